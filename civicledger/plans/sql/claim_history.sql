-- CTEs: the claims history rebuilt from every landed claims batch, one pass with
-- lag/lead over each claim id's daily rows.
claim_rows AS (
    SELECT *,
        md5(concat_ws('-',
            coalesce(idDeputado, '_dbt_utils_surrogate_key_null_'),
            coalesce(numDocumento, '_dbt_utils_surrogate_key_null_'),
            coalesce(strftime(dataDocumento, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_'),
            coalesce(CAST(valorDocumento AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
            coalesce(tipoDespesa, '_dbt_utils_surrogate_key_null_'))) AS id,
        make_timestamptz(CAST(year AS INT), CAST(month AS INT), CAST(day AS INT), 0, 0, 0, 'UTC') AS run_ts
    FROM claim_batches
),
claim_source AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY id, year, month, day
            ORDER BY ano NULLS LAST, mes NULLS LAST, codDocumento NULLS LAST, tipoDocumento NULLS LAST,
                     codTipoDocumento NULLS LAST, urlDocumento NULLS LAST, nomeFornecedor NULLS LAST,
                     cnpjCpfFornecedor NULLS LAST, valorLiquido NULLS LAST, valorGlosa NULLS LAST,
                     numRessarcimento NULLS LAST, codLote NULLS LAST, parcela NULLS LAST
        ) AS rn
        FROM claim_rows
    )
    WHERE rn = 1
),
claim_flagged AS (
    SELECT *,
        (lag(run_ts) OVER w IS NULL
         OR lag(valorDocumento) OVER w IS DISTINCT FROM valorDocumento
         OR lag(valorLiquido) OVER w IS DISTINCT FROM valorLiquido
         OR lag(tipoDespesa) OVER w IS DISTINCT FROM tipoDespesa) AS starts
    FROM claim_source
    WINDOW w AS (PARTITION BY id ORDER BY run_ts)
),
claim_history AS (
    SELECT idDeputado, ano, mes, tipoDespesa, codDocumento, tipoDocumento, codTipoDocumento,
           dataDocumento, numDocumento, valorDocumento, urlDocumento, nomeFornecedor,
           cnpjCpfFornecedor, valorLiquido, valorGlosa, numRessarcimento, codLote, parcela,
           year, month, day, id, run_ts AS valid_from,
           lead(run_ts) OVER (PARTITION BY id ORDER BY run_ts) AS valid_to
    FROM claim_flagged
    WHERE starts
)
