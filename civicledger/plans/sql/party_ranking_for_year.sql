-- needs: deputy_history claim_history models
WITH {needs},
p AS (
    SELECT d.party_initials, sum(f.gross_amount) AS total_amount, count(DISTINCT d.id) AS total_deputies
    FROM fct_expenses f JOIN dim_deputies d ON f.deputy_id = d.id
    WHERE f.year = 2025
    GROUP BY ALL
)
SELECT * FROM (
    SELECT *, CAST(row_number() OVER (ORDER BY total_amount DESC, party_initials ASC NULLS LAST) AS INT) AS position
    FROM p
) WHERE position <= 10
