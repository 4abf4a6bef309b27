-- needs: deputy_history claim_history models
WITH {needs}
SELECT d.party_initials, f.expense_type, f.year, sum(f.gross_amount) AS total_amount,
       count(*) AS claims, count(DISTINCT d.id) AS deputies
FROM fct_expenses f JOIN dim_deputies d ON f.deputy_id = d.id
GROUP BY ALL
