-- needs: deputy_history claim_history models
WITH {needs},
s AS (
    SELECT deputy_id, supplier_tax_id, sum(gross_amount) AS amount FROM fct_expenses
    WHERE deputy_id IS NOT NULL GROUP BY ALL
),
top AS (
    SELECT deputy_id, supplier_tax_id, amount FROM (
        SELECT *, row_number() OVER (PARTITION BY deputy_id ORDER BY amount DESC, supplier_tax_id ASC) AS rn
        FROM s WHERE supplier_tax_id IS NOT NULL
    ) WHERE rn = 1
),
t AS (
    SELECT deputy_id, sum(amount) AS total_amount, count(supplier_tax_id) AS suppliers FROM s GROUP BY ALL
)
SELECT t.deputy_id, t.total_amount, t.suppliers, top.supplier_tax_id AS top_supplier_tax_id,
       CAST(top.amount AS DOUBLE) / CAST(t.total_amount AS DOUBLE) AS top_supplier_share
FROM t LEFT JOIN top USING (deputy_id)
