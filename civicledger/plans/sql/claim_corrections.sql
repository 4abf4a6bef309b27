-- needs: claim_history
WITH {needs},
v AS (
    SELECT id,
        first_value(idDeputado) OVER w AS idDeputado,
        count(*) OVER (PARTITION BY id) AS versions,
        first_value(valorLiquido) OVER w AS first_net,
        last_value(valorLiquido) OVER w AS last_net,
        min(valid_from) OVER (PARTITION BY id) AS first_seen,
        max(valid_from) OVER (PARTITION BY id) AS last_changed
    FROM claim_history
    WINDOW w AS (PARTITION BY id ORDER BY valid_from ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT DISTINCT id, idDeputado, versions, first_net, last_net, last_net - first_net AS net_change,
       first_seen, last_changed
FROM v WHERE versions >= 2
