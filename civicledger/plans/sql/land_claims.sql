WITH r AS (
    SELECT run_date, parent_id, status, body,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS obj
    FROM api_responses
),
bad AS (
    SELECT DISTINCT run_date FROM r
    WHERE (parent_id IS NULL AND NOT (status = 200 AND obj))
       OR (parent_id IS NOT NULL AND status = 200 AND NOT obj)
),
good AS (
    SELECT * FROM r
    WHERE parent_id IS NOT NULL AND status = 200 AND run_date NOT IN (SELECT run_date FROM bad)
),
recs AS (SELECT run_date, parent_id, unnest(json_extract(body, '$.dados[*]')) AS e FROM good)
SELECT parent_id AS idDeputado,
       CAST(json_extract_string(e, '$.ano') AS BIGINT) AS ano,
       CAST(json_extract_string(e, '$.mes') AS BIGINT) AS mes,
       json_extract_string(e, '$.tipoDespesa') AS tipoDespesa,
       CAST(json_extract_string(e, '$.codDocumento') AS BIGINT) AS codDocumento,
       json_extract_string(e, '$.tipoDocumento') AS tipoDocumento,
       CAST(json_extract_string(e, '$.codTipoDocumento') AS BIGINT) AS codTipoDocumento,
       TRY_CAST(json_extract_string(e, '$.dataDocumento') AS TIMESTAMP) AS dataDocumento,
       json_extract_string(e, '$.numDocumento') AS numDocumento,
       CAST(json_extract_string(e, '$.valorDocumento') AS DECIMAL(18, 2)) AS valorDocumento,
       json_extract_string(e, '$.urlDocumento') AS urlDocumento,
       json_extract_string(e, '$.nomeFornecedor') AS nomeFornecedor,
       json_extract_string(e, '$.cnpjCpfFornecedor') AS cnpjCpfFornecedor,
       CAST(json_extract_string(e, '$.valorLiquido') AS DECIMAL(18, 2)) AS valorLiquido,
       CAST(json_extract_string(e, '$.valorGlosa') AS DECIMAL(18, 2)) AS valorGlosa,
       json_extract_string(e, '$.numRessarcimento') AS numRessarcimento,
       CAST(json_extract_string(e, '$.codLote') AS BIGINT) AS codLote,
       CAST(json_extract_string(e, '$.parcela') AS BIGINT) AS parcela,
       substr(run_date, 1, 4) AS year, substr(run_date, 6, 2) AS month, substr(run_date, 9, 2) AS day
FROM recs
