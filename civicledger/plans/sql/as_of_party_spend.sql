-- needs: deputy_history claim_history models
WITH {needs}
SELECT h.siglaPartido AS party_initials, f.year, sum(f.gross_amount) AS total_amount, count(*) AS claims
FROM fct_expenses f
LEFT JOIN dep_history h
  ON TRY_CAST(h.id AS BIGINT) = f.deputy_id
 AND h.valid_from <= f.processed_at
 AND (h.valid_to IS NULL OR f.processed_at < h.valid_to)
WHERE f.deputy_id IS NOT NULL
GROUP BY ALL
