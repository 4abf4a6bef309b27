WITH r AS (
    SELECT run_date, parent_id, status, body,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS obj
    FROM api_responses
),
bad AS (SELECT DISTINCT run_date FROM r WHERE parent_id IS NULL AND NOT (status = 200 AND obj)),
good AS (SELECT * FROM r WHERE parent_id IS NULL AND run_date NOT IN (SELECT run_date FROM bad)),
recs AS (SELECT run_date, unnest(json_extract(body, '$.dados[*]')) AS e FROM good)
SELECT json_extract_string(e, '$.id') AS id, json_extract_string(e, '$.uri') AS uri,
       json_extract_string(e, '$.nome') AS nome, json_extract_string(e, '$.siglaPartido') AS siglaPartido,
       json_extract_string(e, '$.uriPartido') AS uriPartido, json_extract_string(e, '$.siglaUf') AS siglaUf,
       CAST(json_extract_string(e, '$.idLegislatura') AS BIGINT) AS idLegislatura,
       json_extract_string(e, '$.urlFoto') AS urlFoto, json_extract_string(e, '$.email') AS email,
       substr(run_date, 1, 4) AS year, substr(run_date, 6, 2) AS month, substr(run_date, 9, 2) AS day
FROM recs
