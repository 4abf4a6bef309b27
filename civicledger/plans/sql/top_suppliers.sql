-- needs: deputy_history claim_history models
WITH {needs},
names AS (
    SELECT supplier_tax_id, supplier_name FROM (
        SELECT supplier_tax_id, supplier_name,
               row_number() OVER (PARTITION BY supplier_tax_id ORDER BY count(*) DESC, supplier_name ASC) AS rn
        FROM fct_expenses WHERE supplier_tax_id IS NOT NULL AND supplier_name IS NOT NULL
        GROUP BY supplier_tax_id, supplier_name
    ) WHERE rn = 1
),
t AS (
    SELECT supplier_tax_id, sum(gross_amount) AS total_amount, count(*) AS claims,
           count(DISTINCT deputy_id) AS deputies
    FROM fct_expenses WHERE supplier_tax_id IS NOT NULL GROUP BY ALL
    ORDER BY total_amount DESC, supplier_tax_id ASC
    LIMIT 20
)
SELECT t.supplier_tax_id, n.supplier_name, t.total_amount, t.claims, t.deputies
FROM t LEFT JOIN names n USING (supplier_tax_id)
