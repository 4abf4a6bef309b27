-- needs: deputy_history claim_history models
WITH {needs},
by_type AS (
    SELECT deputy_id, expense_type, sum(gross_amount) AS amount FROM fct_expenses GROUP BY ALL
),
top_type AS (
    SELECT deputy_id, expense_type FROM (
        SELECT *, row_number() OVER (PARTITION BY deputy_id ORDER BY amount DESC, expense_type ASC NULLS LAST) AS rn
        FROM by_type
    ) WHERE rn = 1
)
SELECT d.id, d.full_name, d.party_initials, d.state_initials,
       count(f.expense_key) AS claims,
       coalesce(sum(f.gross_amount), 0) AS total_amount,
       count(DISTINCT f.supplier_tax_id) AS suppliers,
       min(f.expense_date) AS first_date, max(f.expense_date) AS last_date,
       (SELECT t.expense_type FROM top_type t WHERE t.deputy_id = d.id) AS top_expense_type
FROM dim_deputies d
LEFT JOIN fct_expenses f ON f.deputy_id = d.id
GROUP BY d.id, d.full_name, d.party_initials, d.state_initials
