-- needs: deputy_history claim_history models
WITH {needs}
SELECT deputy_id, year, month, sum(gross_amount) AS total_amount, count(*) AS claims,
       count(DISTINCT supplier_tax_id) AS suppliers
FROM fct_expenses
GROUP BY ALL
