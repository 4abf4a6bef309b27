-- needs: claim_history
WITH {needs}
SELECT tipoDespesa AS expense_type, ano AS year, count(*) AS claims,
       sum(valorDocumento) AS gross_total, sum(valorGlosa) AS disallowed_total,
       CASE WHEN sum(valorDocumento) <> 0
            THEN CAST(sum(valorGlosa) AS DOUBLE) / CAST(sum(valorDocumento) AS DOUBLE) END AS disallowed_share
FROM claim_history
WHERE valid_to IS NULL
GROUP BY ALL
