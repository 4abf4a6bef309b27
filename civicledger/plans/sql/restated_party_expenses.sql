-- needs: deputy_history claim_history models
WITH {needs},
sent AS (
    SELECT h.id, c.idDeputado, c.ano, c.year || c.month || c.day AS landed, c.cnpjCpfFornecedor AS supplier
    FROM claim_batches c
    JOIN (SELECT DISTINCT id, idDeputado, numDocumento, dataDocumento, valorDocumento, tipoDespesa FROM claim_history) h
      ON (c.idDeputado, c.numDocumento, c.dataDocumento, c.valorDocumento, c.tipoDespesa)
         IS NOT DISTINCT FROM (h.idDeputado, h.numDocumento, h.dataDocumento, h.valorDocumento, h.tipoDespesa)
),
claims AS (SELECT id, any_value(idDeputado) AS idDeputado, max(landed) AS last_sent FROM sent GROUP BY id),
fetches AS (SELECT idDeputado, ano, max(landed) AS latest FROM sent GROUP BY ALL),
counted AS (
    SELECT c.id, count(DISTINCT coalesce(supplier, '<none>')) AS n
    FROM claims c JOIN sent s ON s.id = c.id AND s.landed = c.last_sent GROUP BY c.id
),
facts AS (
    SELECT d.party_initials, d.state_initials, f.month, f.year, f.gross_amount AS gross, n, last_sent < latest AS gone
    FROM fct_expenses f JOIN dim_deputies d ON f.deputy_id = d.id
    JOIN claim_history h ON h.id = f.id AND h.valid_to IS NULL
    JOIN claims c ON c.id = f.id JOIN counted n ON n.id = f.id
    JOIN fetches l ON l.idDeputado = h.idDeputado AND l.ano = h.ano
)
SELECT party_initials, state_initials, month, year, sum(gross) AS total_amount,
       coalesce(sum(gross) FILTER (gone), 0) AS withdrawn, coalesce(sum(gross * (n - 1)) FILTER (NOT gone), 0) AS collapsed,
       total_amount - withdrawn + collapsed AS restated_amount
FROM facts GROUP BY party_initials, state_initials, month, year
