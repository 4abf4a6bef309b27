-- needs: deputy_history
WITH {needs}
SELECT id, from_party, to_party, changed_at FROM (
    SELECT id, lag(siglaPartido) OVER w AS from_party, siglaPartido AS to_party,
           valid_from AS changed_at, lag(valid_from) OVER w AS prev_start
    FROM dep_history
    WINDOW w AS (PARTITION BY id ORDER BY valid_from)
)
WHERE prev_start IS NOT NULL AND from_party IS DISTINCT FROM to_party
