WITH r AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS obj
    FROM api_responses
    WHERE parent_id IS NOT NULL AND status = 200
),
n AS (
    SELECT run_date, parent_id, body,
           list_filter(from_json(json_extract(body, '$.links'), '[{"rel": "VARCHAR", "href": "VARCHAR"}]'),
                       lambda x: x.rel = 'next') AS nexts
    FROM r WHERE obj
)
SELECT run_date, parent_id, coalesce(json_array_length(body, '$.dados'), 0) AS records, nexts[1].href AS next_href
FROM n
WHERE len(nexts) > 0
