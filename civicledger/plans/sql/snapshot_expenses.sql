-- needs: claim_history
WITH {needs}
SELECT * FROM claim_history
