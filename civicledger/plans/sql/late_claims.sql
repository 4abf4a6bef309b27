-- needs: deputy_history claim_history models
WITH {needs}
SELECT id, deputy_id, expense_date, processed_at,
       CAST(date_diff('day', CAST(expense_date AS DATE), CAST(processed_at AT TIME ZONE 'UTC' AS DATE)) AS INT) AS lag_days
FROM stg_expenses
WHERE expense_date IS NOT NULL
  AND date_diff('day', CAST(expense_date AS DATE), CAST(processed_at AT TIME ZONE 'UTC' AS DATE)) > 30
