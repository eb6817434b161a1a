WITH widths(range_width) AS (VALUES (5000000::BIGINT), (50000), (500), (1)),
differing AS (
    SELECT id FROM (FROM arms_applications EXCEPT FROM arms_mirror)
    UNION SELECT id FROM (FROM arms_mirror EXCEPT FROM arms_applications)
), ids AS (
    SELECT id, true AS in_source FROM arms_applications UNION ALL SELECT id, false FROM arms_mirror
)
SELECT range_width, (id - (id % range_width + range_width) % range_width) // range_width AS range_no,
       count(*) FILTER (in_source) AS source_rows, count(*) FILTER (NOT in_source) AS mirror_rows,
       CASE sign(source_rows - mirror_rows) WHEN 1 THEN 'missing' WHEN -1 THEN 'extra' ELSE 'changed' END AS verdict
FROM ids, widths
GROUP BY range_width, range_no
HAVING bool_or(id IN (FROM differing))
