WITH dates AS (SELECT DISTINCT year, month, day, year || '-' || month || '-' || day AS d FROM roster_batches),
seq AS (SELECT *, lag(d) OVER (ORDER BY d) AS p FROM dates),
ids AS (SELECT DISTINCT id, year || '-' || month || '-' || day AS d FROM roster_batches WHERE id IS NOT NULL)
SELECT s.year, s.month, s.day,
    (SELECT count(*) FROM ids a WHERE a.d = s.d) AS present,
    (SELECT count(*) FROM ids a WHERE a.d = s.d
        AND NOT EXISTS (SELECT 1 FROM ids b WHERE b.d = s.p AND b.id = a.id)) AS joined,
    (SELECT count(*) FROM ids b WHERE b.d = s.p
        AND NOT EXISTS (SELECT 1 FROM ids a WHERE a.d = s.d AND a.id = b.id)) AS "left",
    (SELECT count(*) FROM ids a WHERE a.d = s.d
        AND NOT EXISTS (SELECT 1 FROM ids b WHERE b.d = s.p AND b.id = a.id)
        AND EXISTS (SELECT 1 FROM ids c WHERE c.d < s.p AND c.id = a.id)) AS returned
FROM seq s
