-- needs: deputy_history claim_history models
WITH {needs}
SELECT party_initials, state_initials, CAST(total_amount AS DOUBLE) AS total_amount, total_deputies,
       avg_amount_per_deputy
FROM agg_party_expenses
ORDER BY total_amount DESC, party_initials ASC NULLS LAST, state_initials ASC NULLS LAST,
         year ASC NULLS LAST, month ASC NULLS LAST
LIMIT 10
