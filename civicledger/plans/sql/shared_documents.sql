-- needs: deputy_history claim_history models
WITH {needs}
SELECT supplier_tax_id, trim(document_number) AS document_number, count(DISTINCT deputy_id) AS deputies,
       count(*) AS claims, sum(gross_amount) AS total_amount
FROM fct_expenses
WHERE deputy_id IS NOT NULL AND supplier_tax_id IS NOT NULL AND regexp_matches(document_number, '[0-9]')
GROUP BY ALL
HAVING count(DISTINCT deputy_id) >= 2
