-- needs: claim_history
WITH {needs},
sent AS (
    SELECT id, min(idDeputado) AS idDeputado, CAST(min(year || '-' || month || '-' || day) AS DATE) AS landed
    FROM claim_rows GROUP BY id
),
listed AS (
    SELECT id AS idDeputado, CAST(min(year || '-' || month || '-' || day) AS DATE) AS first_listed
    FROM roster_batches GROUP BY id
),
reached AS (
    SELECT least((SELECT max(year || '-' || month || '-' || day) FROM claim_batches),
                 (SELECT max(year || '-' || month || '-' || day) FROM roster_batches)) AS day
)
SELECT id, idDeputado, landed,
       CASE WHEN first_listed <= landed + 3 THEN first_listed END AS deputy_landed,
       CASE WHEN first_listed <= landed + 3 THEN 'matched' ELSE 'orphan' END AS outcome
FROM sent LEFT JOIN listed USING (idDeputado), reached
WHERE first_listed <= landed + 3 OR landed + 3 < CAST(reached.day AS DATE)
