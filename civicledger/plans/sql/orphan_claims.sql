-- needs: deputy_history claim_history models
WITH {needs}
SELECT deputy_id, count(*) AS claims, sum(gross_amount) AS total_amount,
       min(expense_date) AS first_date, max(expense_date) AS last_date
FROM fct_expenses f
WHERE NOT EXISTS (SELECT 1 FROM dim_deputies d WHERE d.id = f.deputy_id)
GROUP BY deputy_id
