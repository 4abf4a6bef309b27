SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY idDeputado, numDocumento, dataDocumento, valorDocumento, tipoDespesa
        ORDER BY year DESC, month DESC, day DESC,
                 ano NULLS LAST, mes NULLS LAST, codDocumento NULLS LAST, tipoDocumento NULLS LAST,
                 codTipoDocumento NULLS LAST, urlDocumento NULLS LAST, nomeFornecedor NULLS LAST,
                 cnpjCpfFornecedor NULLS LAST, valorLiquido NULLS LAST, valorGlosa NULLS LAST,
                 numRessarcimento NULLS LAST, codLote NULLS LAST, parcela NULLS LAST
    ) AS rn
    FROM claim_batches
)
WHERE rn = 1
