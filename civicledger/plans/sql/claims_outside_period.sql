-- needs: deputy_history claim_history models
WITH {needs}
SELECT id, deputy_id, year, month, expense_date,
       (year * 12 + month) - (year(expense_date) * 12 + month(expense_date)) AS months_apart
FROM stg_expenses
WHERE expense_date IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
  AND (year <> year(expense_date) OR month <> month(expense_date))
