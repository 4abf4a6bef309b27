-- needs: deputy_history claim_history models
WITH {needs}
SELECT f.expense_key, f.year, f.month, f.expense_date, f.expense_type, f.gross_amount, f.supplier_name,
       d.full_name AS deputy_name, d.party_initials, d.state_initials, d.photo_url AS deputy_photo_url,
       make_date(CAST(f.year AS INT), CAST(f.month AS INT), 1) AS reference_month
FROM fct_expenses f
LEFT JOIN dim_deputies d ON f.deputy_id = d.id
