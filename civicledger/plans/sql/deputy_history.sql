-- CTEs: the stored deputy history continued with the roster batches landed since,
-- one pass with lag/lead over each id's daily rows.
dh_stored AS (
    SELECT * FROM deputy_history
),
dh_last AS (
    SELECT coalesce(greatest(max(valid_from), max(valid_to)), TIMESTAMPTZ '0001-01-01 00:00:00+00') AS t
    FROM dh_stored
),
roster_source AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *,
            make_timestamptz(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT), 0, 0, 0, 'UTC') AS run_ts,
            row_number() OVER (
                PARTITION BY id, year, month, day
                ORDER BY uri NULLS LAST, nome NULLS LAST, siglaPartido NULLS LAST, uriPartido NULLS LAST,
                         siglaUf NULLS LAST, idLegislatura NULLS LAST, urlFoto NULLS LAST, email NULLS LAST
            ) AS rn
        FROM roster_batches
        WHERE id IS NOT NULL
    )
    WHERE rn = 1 AND run_ts > (SELECT t FROM dh_last)
),
dh_candidates AS (
    SELECT id, uri, nome, siglaPartido, uriPartido, siglaUf, idLegislatura, urlFoto, email,
           year, month, day, valid_from AS run_ts, 0 AS origin
    FROM dh_stored WHERE valid_to IS NULL
    UNION ALL
    SELECT id, uri, nome, siglaPartido, uriPartido, siglaUf, idLegislatura, urlFoto, email,
           year, month, day, run_ts, 1 AS origin
    FROM roster_source
),
dh_flagged AS (
    SELECT *,
        (lag(run_ts) OVER w IS NULL
         OR lag(nome) OVER w IS DISTINCT FROM nome
         OR lag(siglaPartido) OVER w IS DISTINCT FROM siglaPartido
         OR lag(siglaUf) OVER w IS DISTINCT FROM siglaUf
         OR lag(urlFoto) OVER w IS DISTINCT FROM urlFoto) AS starts
    FROM dh_candidates
    WINDOW w AS (PARTITION BY id ORDER BY run_ts)
),
dep_history AS (
    SELECT id, uri, nome, siglaPartido, uriPartido, siglaUf, idLegislatura, urlFoto, email,
           year, month, day, valid_from, valid_to
    FROM dh_stored WHERE valid_to IS NOT NULL
    UNION ALL
    SELECT id, uri, nome, siglaPartido, uriPartido, siglaUf, idLegislatura, urlFoto, email,
           year, month, day, run_ts AS valid_from,
           lead(run_ts) OVER (PARTITION BY id ORDER BY run_ts) AS valid_to
    FROM dh_flagged
    WHERE origin = 0 OR starts
)
