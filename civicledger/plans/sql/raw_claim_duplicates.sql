SELECT year, month, day, idDeputado, numDocumento, dataDocumento, valorDocumento, tipoDespesa,
       count(*) AS rows,
       count(DISTINCT {'a': idDeputado, 'b': ano, 'c': mes, 'd': tipoDespesa, 'e': codDocumento,
                       'f': tipoDocumento, 'g': codTipoDocumento, 'h': dataDocumento, 'i': numDocumento,
                       'j': valorDocumento, 'k': urlDocumento, 'l': nomeFornecedor, 'm': cnpjCpfFornecedor,
                       'n': valorLiquido, 'o': valorGlosa, 'p': numRessarcimento, 'q': codLote,
                       'r': parcela}) AS distinct_rows
FROM claim_batches
GROUP BY year, month, day, idDeputado, numDocumento, dataDocumento, valorDocumento, tipoDespesa
HAVING count(*) > 1
