-- needs: deputy_history claim_history
WITH {needs},
dates AS (
    SELECT DISTINCT CAST(year || '-' || month || '-' || day AS DATE) AS d FROM roster_batches
    UNION SELECT DISTINCT CAST(year || '-' || month || '-' || day AS DATE) FROM claim_batches
),
moments AS (SELECT d, CAST(d AS TIMESTAMP) AT TIME ZONE 'UTC' AS ts, lag(d) OVER (ORDER BY d) AS before FROM dates),
dims AS (
    SELECT d, TRY_CAST(id AS BIGINT) AS deputy, siglaPartido AS party_initials, siglaUf AS state_initials
    FROM (SELECT *, min(valid_from) OVER (PARTITION BY id) AS first_seen FROM dep_history)
    JOIN moments ON valid_from <= ts AND (valid_to IS NULL OR valid_to > ts)
    QUALIFY row_number() OVER (PARTITION BY d, TRY_CAST(id AS BIGINT) ORDER BY first_seen DESC) = 1
),
facts AS (
    SELECT d, TRY_CAST(idDeputado AS BIGINT) AS deputy, mes AS month, ano AS year, valorDocumento AS gross,
           first_seen = ts AS is_new
    FROM (SELECT *, min(valid_from) OVER (PARTITION BY id) AS first_seen FROM claim_history)
    JOIN moments ON valid_from <= ts AND (valid_to IS NULL OR valid_to > ts)
    WHERE valorDocumento > 0
),
gold AS (
    SELECT d, party_initials, state_initials, month, year, sum(gross) AS total, count(DISTINCT deputy) AS deputies,
           coalesce(sum(gross) FILTER (is_new), 0) AS new_claims
    FROM facts JOIN dims USING (d, deputy) GROUP BY ALL
),
keys AS (SELECT DISTINCT party_initials, state_initials, month, year FROM gold),
pairs AS (
    SELECT m.d AS changed_on, k.*, coalesce(b.total, 0) AS total_before, coalesce(a.total, 0) AS total_after,
           coalesce(b.deputies, 0) AS deputies_before, coalesce(a.deputies, 0) AS deputies_after,
           coalesce(a.new_claims, 0) AS new_claims
    FROM moments m CROSS JOIN keys k
    LEFT JOIN gold a ON a.d = m.d AND (a.party_initials, a.state_initials, a.month, a.year) IS NOT DISTINCT FROM (k.party_initials, k.state_initials, k.month, k.year)
    LEFT JOIN gold b ON b.d = m.before AND (b.party_initials, b.state_initials, b.month, b.year) IS NOT DISTINCT FROM (k.party_initials, k.state_initials, k.month, k.year)
)
SELECT *, total_after - total_before - new_claims AS moved
FROM pairs WHERE total_before <> total_after OR deputies_before <> deputies_after
