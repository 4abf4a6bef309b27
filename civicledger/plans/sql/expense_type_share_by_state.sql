-- needs: deputy_history claim_history models
WITH {needs},
t AS (
    SELECT d.state_initials, f.expense_type, sum(f.gross_amount) AS total_amount
    FROM fct_expenses f JOIN dim_deputies d ON f.deputy_id = d.id
    GROUP BY ALL
)
SELECT *, CAST(total_amount AS DOUBLE) / sum(CAST(total_amount AS DOUBLE)) OVER (PARTITION BY state_initials) AS share
FROM t
