-- needs: claim_history
WITH {needs},
tuples AS (
    SELECT DISTINCT idDeputado, numDocumento, dataDocumento, valorDocumento, tipoDespesa, id FROM claim_rows
)
SELECT id, count(*) AS tuples FROM tuples GROUP BY id HAVING count(*) > 1
