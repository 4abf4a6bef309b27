-- needs: claim_history
WITH {needs}
SELECT year, month, day, count(*) AS rows, count(DISTINCT idDeputado) AS deputies,
       count(DISTINCT id) AS claims, sum(valorDocumento) AS gross_sum
FROM claim_rows
GROUP BY year, month, day
