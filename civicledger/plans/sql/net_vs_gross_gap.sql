-- needs: deputy_history claim_history models
WITH {needs}
SELECT deputy_id, year, sum(gross_amount) AS gross_total, sum(net_amount) AS net_total,
       sum(gross_amount) - sum(net_amount) AS gap,
       count(*) FILTER (WHERE gross_amount IS NOT NULL AND net_amount IS NOT NULL AND net_amount < gross_amount) AS reduced_claims
FROM stg_expenses
GROUP BY ALL
