-- needs: deputy_history claim_history models
WITH {needs},
paid AS (
    SELECT DISTINCT f.year, d.party_initials AS party, f.supplier_tax_id AS supplier
    FROM fct_expenses f JOIN dim_deputies d ON f.deputy_id = d.id
    WHERE supplier_tax_id IS NOT NULL AND party_initials IS NOT NULL
),
sizes AS (SELECT year, party, count(*) AS n FROM paid GROUP BY ALL)
SELECT a.year, a.party AS party_a, b.party AS party_b, a.n AS suppliers_a, b.n AS suppliers_b,
       count(s.supplier) AS shared, a.n + b.n - count(s.supplier) AS either
FROM sizes a JOIN sizes b ON a.year = b.year AND a.party < b.party
LEFT JOIN (SELECT x.year, x.party AS one, y.party AS other, x.supplier FROM paid x JOIN paid y USING (year, supplier)) s
    ON s.year = a.year AND s.one = a.party AND s.other = b.party
GROUP BY a.year, a.party, b.party, a.n, b.n
