-- needs: claim_history
WITH {needs},
dates AS (SELECT DISTINCT make_date(year::INT, month::INT, day::INT) AS as_of FROM claim_batches),
totals AS (
    SELECT h.ano AS year, h.mes AS month, d.as_of, count(*) AS claims, CAST(sum(h.valorDocumento) AS DECIMAL(28, 2)) AS total_amount
    FROM claim_history h
    JOIN dates d ON h.valid_from <= d.as_of::TIMESTAMPTZ AND (h.valid_to IS NULL OR h.valid_to > d.as_of::TIMESTAMPTZ)
    WHERE h.valorDocumento > 0
    GROUP BY ALL
)
SELECT t.*, t.total_amount::DOUBLE / l.total_amount::DOUBLE AS share_of_latest
FROM totals t
LEFT JOIN totals l ON l.year = t.year AND l.month = t.month AND l.as_of = (SELECT max(as_of) FROM dates)
