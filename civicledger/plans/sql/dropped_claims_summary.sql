-- needs: deputy_history claim_history models
WITH {needs}
SELECT deputy_id,
       CASE WHEN gross_amount IS NULL THEN 'null' WHEN gross_amount = 0 THEN 'zero' ELSE 'negative' END AS reason,
       count(*) AS claims, sum(gross_amount) AS total_amount
FROM stg_expenses
WHERE gross_amount IS NULL OR gross_amount <= 0
GROUP BY ALL
