WITH s AS (
    SELECT count(*) AS source_rows, coalesce(min(id), 0) AS source_min_id, coalesce(max(id), 0) AS source_max_id
    FROM arms_applications
), t AS (
    SELECT count(*) AS target_rows, coalesce(min(id), 0) AS target_min_id, coalesce(max(id), 0) AS target_max_id
    FROM arms_mirror
), p AS (
    SELECT count(*) AS pending_rows, min(id) AS first_pending_id, max(id) AS last_pending_id
    FROM arms_applications WHERE coalesce(id > (SELECT max(id) FROM arms_mirror), true)
)
SELECT s.*, t.*, source_rows - target_rows AS row_difference,
       CASE sign(source_rows - target_rows) WHEN 0 THEN 'in sync' WHEN 1 THEN 'missing' ELSE 'extra' END AS verdict,
       p.*, ceil(pending_rows / 1500)::BIGINT AS incremental_batches, ceil(source_rows / 1500)::BIGINT AS full_batches
FROM s, t, p
