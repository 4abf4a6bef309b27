-- needs: deputy_history claim_history models
WITH {needs}
SELECT deputy_id, expense_type, count(*) AS claims, sum(gross_amount) AS total_amount
FROM fct_expenses
WHERE dayofweek(expense_date) IN (0, 6)
GROUP BY ALL
