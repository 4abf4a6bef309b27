-- needs: deputy_history claim_history models
-- as_of: 2025-03-07 12:00:00+00
WITH {needs}
SELECT * FROM agg_party_expenses
