WITH r AS (
    SELECT run_date, CASE WHEN parent_id IS NULL THEN 'roster' ELSE 'claims' END AS kind, status, body,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS obj
    FROM api_responses
),
n AS (
    SELECT *, CASE WHEN obj THEN coalesce(json_array_length(body, '$.dados'), 0) ELSE 0 END AS records
    FROM r
)
SELECT run_date, kind, status, count(*) AS responses,
       count(*) FILTER (WHERE obj) AS json_bodies,
       count(*) FILTER (WHERE obj AND records = 0) AS empty_bodies,
       sum(records) AS records
FROM n
GROUP BY ALL
