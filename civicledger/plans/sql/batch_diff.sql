-- needs: claim_history
WITH {needs},
dates AS (SELECT DISTINCT year, month, day, year || '-' || month || '-' || day AS d FROM claim_batches),
seq AS (SELECT *, lag(d) OVER (ORDER BY d) AS p FROM dates),
ids AS (SELECT id, year || '-' || month || '-' || day AS d, valorLiquido FROM claim_source),
raw AS (SELECT year || '-' || month || '-' || day AS d, count(*) AS n FROM claim_batches GROUP BY 1),
pairs AS (
    SELECT s.d, a.id, a.valorLiquido AS cur, b.valorLiquido AS prev, b.id IS NOT NULL AS on_prev
    FROM seq s JOIN ids a ON a.d = s.d LEFT JOIN ids b ON b.d = s.p AND b.id = a.id
),
gone AS (
    SELECT s.d, count(*) AS n
    FROM seq s JOIN ids b ON b.d = s.p LEFT JOIN ids a ON a.d = s.d AND a.id = b.id
    WHERE a.id IS NULL
    GROUP BY s.d
)
SELECT s.year, s.month, s.day, r.n AS rows,
       count(p.id) AS claims,
       count(p.id) FILTER (WHERE NOT p.on_prev) AS added,
       coalesce(max(g.n), 0) AS removed,
       count(p.id) FILTER (WHERE p.on_prev AND p.prev IS DISTINCT FROM p.cur) AS changed
FROM seq s
JOIN raw r ON r.d = s.d
LEFT JOIN pairs p ON p.d = s.d
LEFT JOIN gone g ON g.d = s.d
GROUP BY s.year, s.month, s.day, r.n
