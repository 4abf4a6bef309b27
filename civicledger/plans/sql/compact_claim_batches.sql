WITH dated AS (
    SELECT * EXCLUDE (year, month, day), CAST(year || '-' || month || '-' || day AS DATE) AS landed FROM claim_batches
),
counted AS (SELECT *, count(*) AS copies FROM dated GROUP BY ALL),
days AS (SELECT landed, row_number() OVER (ORDER BY landed) AS place FROM (SELECT DISTINCT landed FROM dated)),
spans AS (
    SELECT counted.*, place - row_number() OVER (
        PARTITION BY idDeputado, ano, mes, tipoDespesa, codDocumento, tipoDocumento, codTipoDocumento, dataDocumento,
                     numDocumento, valorDocumento, urlDocumento, nomeFornecedor, cnpjCpfFornecedor, valorLiquido,
                     valorGlosa, numRessarcimento, codLote, parcela, copies
        ORDER BY place) AS span
    FROM counted JOIN days USING (landed)
)
SELECT * EXCLUDE (span)
FROM (SELECT * EXCLUDE (landed), min(landed) AS first_day, max(landed) AS last_day FROM spans GROUP BY ALL)
