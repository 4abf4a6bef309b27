-- needs: deputy_history claim_history models
WITH {needs},
pairs AS (
    SELECT deputy_id, supplier_tax_id, count(*) AS claims, sum(gross_amount) AS total_amount
    FROM fct_expenses
    WHERE supplier_tax_id IS NOT NULL AND supplier_tax_id <> ''
    GROUP BY ALL
),
shaped AS (
    SELECT *, length(supplier_tax_id) AS n, regexp_full_match(supplier_tax_id, '[0-9]+') AS digits
    FROM pairs
),
sums AS (
    SELECT *,
        CASE WHEN digits AND n = 14 THEN list_sum(list_transform(range(12),
            lambda i: TRY_CAST(substr(supplier_tax_id, i + 1, 1) AS INT) * [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2][i + 1])) END AS c1,
        CASE WHEN digits AND n = 14 THEN list_sum(list_transform(range(13),
            lambda i: TRY_CAST(substr(supplier_tax_id, i + 1, 1) AS INT) * [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2][i + 1])) END AS c2,
        CASE WHEN digits AND n = 11 THEN list_sum(list_transform(range(9),
            lambda i: TRY_CAST(substr(supplier_tax_id, i + 1, 1) AS INT) * (10 - i))) END AS p1,
        CASE WHEN digits AND n = 11 THEN list_sum(list_transform(range(10),
            lambda i: TRY_CAST(substr(supplier_tax_id, i + 1, 1) AS INT) * (11 - i))) END AS p2
    FROM shaped
),
checked AS (
    SELECT *,
        CASE
            WHEN NOT digits THEN 'non_digit'
            WHEN n NOT IN (11, 14) THEN 'length'
            WHEN n = 14 AND NOT (
                TRY_CAST(substr(supplier_tax_id, 13, 1) AS INT) = CASE WHEN c1 % 11 < 2 THEN 0 ELSE 11 - c1 % 11 END
                AND TRY_CAST(substr(supplier_tax_id, 14, 1) AS INT) = CASE WHEN c2 % 11 < 2 THEN 0 ELSE 11 - c2 % 11 END
            ) THEN 'check_digits'
            WHEN n = 11 AND NOT (
                TRY_CAST(substr(supplier_tax_id, 10, 1) AS INT) = (p1 * 10 % 11) % 10
                AND TRY_CAST(substr(supplier_tax_id, 11, 1) AS INT) = (p2 * 10 % 11) % 10
            ) THEN 'check_digits'
        END AS reason
    FROM sums
)
SELECT deputy_id, supplier_tax_id, reason, claims, total_amount
FROM checked
WHERE reason IS NOT NULL
