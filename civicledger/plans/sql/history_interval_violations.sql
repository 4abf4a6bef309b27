WITH h AS (
    SELECT *, row_number() OVER (ORDER BY id, valid_from, valid_to, nome, uri) AS rid FROM deputy_history
),
v AS (SELECT id, count(*) AS versions FROM h GROUP BY id),
p AS (
    SELECT id, 'many_open' AS problem FROM h GROUP BY id HAVING count(*) FILTER (WHERE valid_to IS NULL) > 1
    UNION
    SELECT id, 'empty_interval' FROM h WHERE valid_to <= valid_from
    UNION
    SELECT a.id, 'overlap' FROM h a JOIN h b ON a.id = b.id AND a.rid < b.rid
    WHERE greatest(a.valid_from, b.valid_from)
          < least(coalesce(a.valid_to, 'infinity'::TIMESTAMPTZ), coalesce(b.valid_to, 'infinity'::TIMESTAMPTZ))
    UNION
    SELECT id, 'duplicate_start' FROM h GROUP BY id, valid_from HAVING count(*) > 1
)
SELECT p.id, p.problem, v.versions FROM p JOIN v USING (id)
