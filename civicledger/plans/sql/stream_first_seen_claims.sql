-- needs: claim_history
WITH {needs}
SELECT id, min(idDeputado) AS idDeputado,
       CAST(min(year || '-' || month || '-' || day) AS DATE) AS first_seen,
       CAST(max(year || '-' || month || '-' || day) AS DATE) AS last_seen,
       count(DISTINCT year || '-' || month || '-' || day) AS batches,
       count(*) AS rows
FROM claim_rows
GROUP BY id
