WITH source_cells AS (
    FROM (SELECT id, COLUMNS(* EXCLUDE (id))::VARCHAR FROM arms_applications)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
), mirror_cells AS (
    FROM (SELECT id, COLUMNS(* EXCLUDE (id))::VARCHAR FROM arms_mirror)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
), layout AS (
    SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE arms_applications)
)
SELECT id, 'changed' AS kind, string_agg(column_name, ',' ORDER BY place) AS changed_columns
FROM source_cells s JOIN mirror_cells m USING (id, column_name) JOIN layout USING (column_name)
WHERE s.cell IS DISTINCT FROM m.cell
GROUP BY id
UNION ALL SELECT id, 'missing', NULL FROM arms_applications ANTI JOIN arms_mirror USING (id)
UNION ALL SELECT id, 'extra', NULL FROM arms_mirror ANTI JOIN arms_applications USING (id)
