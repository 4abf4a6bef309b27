-- needs: deputy_history claim_history models
WITH {needs}
SELECT 'avn' AS party, coalesce(CAST(sum(total_amount) AS DOUBLE), 0.0) AS total_amount
FROM agg_party_expenses
WHERE party_initials = upper('avn')
