SELECT idDeputado, numDocumento, dataDocumento, valorDocumento, tipoDespesa,
       count(DISTINCT {'t': cnpjCpfFornecedor, 'n': nomeFornecedor}) AS suppliers,
       list_sort(list_distinct(list(cnpjCpfFornecedor))) AS tax_ids
FROM claim_batches
GROUP BY idDeputado, numDocumento, dataDocumento, valorDocumento, tipoDespesa
HAVING count(DISTINCT {'t': cnpjCpfFornecedor, 'n': nomeFornecedor}) >= 2
