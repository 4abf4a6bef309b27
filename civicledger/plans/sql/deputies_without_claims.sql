-- needs: deputy_history claim_history models
WITH {needs}
SELECT id, full_name, party_initials, state_initials
FROM dim_deputies d
WHERE NOT EXISTS (SELECT 1 FROM fct_expenses f WHERE f.deputy_id = d.id)
