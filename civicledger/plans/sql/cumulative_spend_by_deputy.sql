-- needs: deputy_history claim_history models
WITH {needs},
t AS (
    SELECT deputy_id, expense_date, sum(gross_amount) AS day_total FROM fct_expenses
    WHERE deputy_id IS NOT NULL AND expense_date IS NOT NULL GROUP BY ALL
)
SELECT deputy_id, CAST(year(expense_date) AS INT) AS calendar_year, expense_date, day_total,
       sum(day_total) OVER (PARTITION BY deputy_id, year(expense_date) ORDER BY expense_date) AS running_total
FROM t
