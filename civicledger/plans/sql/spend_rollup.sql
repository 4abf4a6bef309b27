-- needs: deputy_history claim_history models
WITH {needs}
SELECT CAST(GROUPING(d.party_initials) + GROUPING(d.state_initials) + GROUPING(f.year) AS INT) AS level,
       d.party_initials, d.state_initials, f.year, sum(f.gross_amount) AS total_amount, count(*) AS claims
FROM fct_expenses f JOIN dim_deputies d ON f.deputy_id = d.id
GROUP BY ROLLUP (d.party_initials, d.state_initials, f.year)
