-- needs: deputy_history claim_history models
WITH {needs},
k AS (
    SELECT 'stg_deputies' AS model, 'id' AS "column", CAST(id AS VARCHAR) AS value FROM stg_deputies
    UNION ALL SELECT 'stg_expenses', 'id', id FROM stg_expenses
    UNION ALL SELECT 'dim_deputies', 'id', CAST(id AS VARCHAR) FROM dim_deputies
    UNION ALL SELECT 'fct_expenses', 'expense_key', expense_key FROM fct_expenses
)
SELECT model, "column", 'unique' AS test, value, count(*) AS failures
FROM k WHERE value IS NOT NULL GROUP BY model, "column", value HAVING count(*) > 1
UNION ALL
SELECT model, "column", 'not_null' AS test, NULL AS value, count(*) AS failures
FROM k WHERE value IS NULL GROUP BY model, "column"
