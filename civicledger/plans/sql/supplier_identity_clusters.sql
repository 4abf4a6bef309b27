WITH pairs AS (
    SELECT DISTINCT cnpjCpfFornecedor AS t,
        replace(replace(replace(
            strip_accents(upper(regexp_replace(trim(nomeFornecedor), ' +', ' ', 'g'))),
            '.', ''), '/', ''), '-', '') AS nm
    FROM claim_batches
    WHERE cnpjCpfFornecedor IS NOT NULL AND cnpjCpfFornecedor <> '' AND nomeFornecedor IS NOT NULL
),
links AS (
    SELECT DISTINCT a.t AS a, b.t AS b FROM pairs a JOIN pairs b ON a.nm = b.nm
),
reach AS (
    WITH RECURSIVE walk(t, r) AS (
        SELECT DISTINCT t, t FROM pairs
        UNION
        SELECT walk.t, links.b FROM walk JOIN links ON walk.r = links.a
    )
    SELECT * FROM walk
),
clusters AS (
    SELECT t, min(r) AS cluster_id FROM reach GROUP BY t
)
SELECT t AS supplier_tax_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM clusters
