-- needs: deputy_history claim_history models
WITH {needs}
SELECT expense_type, year, month, sum(gross_amount) AS total_amount, count(*) AS claims,
       count(DISTINCT deputy_id) AS deputies, CAST(sum(gross_amount) AS DOUBLE) / count(*) AS mean_claim
FROM fct_expenses
GROUP BY ALL
