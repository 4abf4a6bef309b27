-- needs: deputy_history claim_history models
WITH {needs},
view_rows AS (
    SELECT f.year, f.month, f.gross_amount,
           NOT EXISTS (SELECT 1 FROM dim_deputies d WHERE d.id = f.deputy_id) AS orphan
    FROM fct_expenses f LEFT JOIN dim_deputies d ON f.deputy_id = d.id
),
v AS (
    SELECT year, month, sum(gross_amount) AS view_total,
           coalesce(sum(gross_amount) FILTER (WHERE orphan), 0) AS orphan_total
    FROM view_rows GROUP BY ALL
),
a AS (SELECT year, month, sum(total_amount) AS agg_total FROM agg_party_expenses GROUP BY ALL)
SELECT v.year, v.month, v.view_total, v.orphan_total, coalesce(a.agg_total, 0) AS agg_total,
       v.view_total - v.orphan_total - coalesce(a.agg_total, 0) AS difference
FROM v LEFT JOIN a ON a.year = v.year AND a.month = v.month
