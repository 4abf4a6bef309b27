-- needs: deputy_history claim_history models
WITH {needs}
SELECT f.supplier_tax_id, count(DISTINCT d.id) AS deputies, count(DISTINCT d.party_initials) AS parties,
       count(DISTINCT d.state_initials) AS states, sum(f.gross_amount) AS total_amount
FROM fct_expenses f JOIN dim_deputies d ON f.deputy_id = d.id
WHERE f.supplier_tax_id IS NOT NULL
GROUP BY ALL
