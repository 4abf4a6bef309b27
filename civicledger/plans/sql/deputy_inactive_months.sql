-- needs: deputy_history claim_history models
WITH {needs},
v AS (
    SELECT deputy_id, year * 12 + month - 1 AS m FROM fct_expenses
    WHERE deputy_id IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
),
span AS (SELECT unnest(range(min(m), max(m) + 1)) AS m FROM v),
deps AS (SELECT DISTINCT deputy_id FROM v)
SELECT d.deputy_id, CAST(floor(s.m / 12) AS BIGINT) AS year, CAST(s.m % 12 + 1 AS BIGINT) AS month
FROM deps d, span s
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.deputy_id = d.deputy_id AND v.m = s.m)
