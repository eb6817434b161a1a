WITH RECURSIVE licenses AS (
    SELECT * FROM driving_licenses QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), descendants(id, root_id, links, first_applied_date, ending) AS (
    SELECT id, id, 0, applied_date, if(previous_id IS NULL, 'complete', 'broken')
    FROM licenses l WHERE NOT EXISTS (FROM licenses earlier WHERE earlier.id = l.previous_id)
    UNION ALL
    SELECT l.id, root_id, links + 1, first_applied_date, ending
    FROM descendants d JOIN licenses l ON l.previous_id = d.id
)
SELECT id, root_id, links, first_applied_date, coalesce(ending, 'circular') AS ending
FROM licenses LEFT JOIN descendants USING (id)
