-- needs: deputy_history claim_history models
WITH {needs},
m AS (
    SELECT deputy_id, year, month, sum(gross_amount) AS total_amount FROM fct_expenses
    WHERE deputy_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
)
SELECT a.deputy_id, a.year, a.month, a.total_amount, b.total_amount AS previous_total,
       a.total_amount - b.total_amount AS change,
       CASE WHEN b.total_amount <> 0 THEN CAST(a.total_amount - b.total_amount AS DOUBLE) / CAST(b.total_amount AS DOUBLE) END AS pct_change
FROM m a
LEFT JOIN m b ON b.deputy_id = a.deputy_id AND b.year * 12 + b.month = a.year * 12 + a.month - 1
