-- needs: deputy_history claim_history models
WITH {needs}
SELECT * FROM agg_party_expenses
