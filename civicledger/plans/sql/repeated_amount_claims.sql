-- needs: deputy_history claim_history models
WITH {needs}
SELECT deputy_id, supplier_tax_id, expense_date, gross_amount, count(*) AS claims,
       list_sort(list(expense_key)) AS expense_keys
FROM fct_expenses
WHERE deputy_id IS NOT NULL AND supplier_tax_id IS NOT NULL AND expense_date IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
