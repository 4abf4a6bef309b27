-- needs: deputy_history claim_history models
WITH {needs},
t AS (
    SELECT d.party_initials, f.expense_type, sum(f.gross_amount) AS total_amount
    FROM fct_expenses f JOIN dim_deputies d ON f.deputy_id = d.id
    GROUP BY ALL
)
SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY party_initials ORDER BY total_amount DESC, expense_type ASC NULLS LAST) AS INT) AS type_rank
    FROM t
) WHERE type_rank <= 3
