-- needs: deputy_history
WITH {needs},
marked AS (
    SELECT *,
        CASE WHEN lag(valid_from) OVER w IS NULL OR lag(siglaPartido) OVER w IS DISTINCT FROM siglaPartido
             THEN 1 ELSE 0 END AS new_stint
    FROM dep_history
    WINDOW w AS (PARTITION BY id ORDER BY valid_from)
),
numbered AS (
    SELECT *, sum(new_stint) OVER (PARTITION BY id ORDER BY valid_from ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stint
    FROM marked
),
stints AS (
    SELECT id, stint, any_value(siglaPartido) AS party_initials, min(valid_from) AS started_at,
           count(*) AS versions
    FROM numbered GROUP BY id, stint
),
ends AS (
    SELECT id, stint, valid_to AS ended_at FROM (
        SELECT id, stint, valid_to, row_number() OVER (PARTITION BY id, stint ORDER BY valid_from DESC) AS rn
        FROM numbered
    ) WHERE rn = 1
)
SELECT s.id, s.party_initials, s.started_at, e.ended_at, s.versions,
       CAST(date_diff('day', CAST(s.started_at AT TIME ZONE 'UTC' AS DATE), CAST(e.ended_at AT TIME ZONE 'UTC' AS DATE)) AS INT) AS days
FROM stints s JOIN ends e USING (id, stint)
