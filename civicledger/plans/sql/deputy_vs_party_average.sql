-- needs: deputy_history claim_history models
WITH {needs},
t AS (
    SELECT f.deputy_id, d.party_initials, sum(f.gross_amount) AS total_amount
    FROM fct_expenses f JOIN dim_deputies d ON f.deputy_id = d.id
    GROUP BY ALL
),
a AS (SELECT party_initials, sum(CAST(total_amount AS DOUBLE)) / count(*) AS party_average FROM t GROUP BY ALL)
SELECT t.deputy_id, t.party_initials, t.total_amount, a.party_average,
       CAST(t.total_amount AS DOUBLE) / a.party_average AS ratio
FROM t JOIN a ON t.party_initials IS NOT DISTINCT FROM a.party_initials
