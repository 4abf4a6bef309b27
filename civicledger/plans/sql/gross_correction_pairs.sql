-- needs: deputy_history claim_history models
WITH {needs}
SELECT deputy_id, document_number, expense_date, count(*) AS claims,
       list_sort(list(gross_amount), 'ASC', 'NULLS LAST') AS gross_amounts,
       list_sort(list_distinct(list(expense_type))) AS expense_types
FROM stg_expenses
WHERE deputy_id IS NOT NULL AND document_number IS NOT NULL AND expense_date IS NOT NULL
GROUP BY deputy_id, document_number, expense_date
HAVING count(*) >= 2
