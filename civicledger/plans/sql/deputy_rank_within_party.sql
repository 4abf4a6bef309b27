-- needs: deputy_history claim_history models
WITH {needs},
t AS (
    SELECT f.deputy_id, d.full_name, d.party_initials, sum(f.gross_amount) AS total_amount
    FROM fct_expenses f JOIN dim_deputies d ON f.deputy_id = d.id
    GROUP BY ALL
)
SELECT deputy_id, full_name, party_initials, total_amount,
       CAST(rank() OVER (PARTITION BY party_initials ORDER BY total_amount DESC) AS INT) AS party_rank,
       count(*) OVER (PARTITION BY party_initials) AS party_deputies
FROM t
