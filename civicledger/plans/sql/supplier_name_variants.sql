WITH pairs AS (
    SELECT DISTINCT cnpjCpfFornecedor AS supplier_tax_id, nomeFornecedor AS name,
        replace(replace(replace(
            strip_accents(upper(regexp_replace(trim(nomeFornecedor), ' +', ' ', 'g'))),
            '.', ''), '/', ''), '-', '') AS normalized
    FROM claim_batches
    WHERE cnpjCpfFornecedor IS NOT NULL AND nomeFornecedor IS NOT NULL
)
SELECT supplier_tax_id, count(DISTINCT name) AS raw_variants, count(DISTINCT normalized) AS normalized_variants,
       list_sort(list_distinct(list(normalized))) AS names
FROM pairs
GROUP BY supplier_tax_id
