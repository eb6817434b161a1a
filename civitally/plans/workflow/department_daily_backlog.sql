WITH steps AS (
    SELECT *, lead(created_at) OVER (PARTITION BY source_db, application_id ORDER BY created_at, id)::DATE AS moved_on
    FROM application_histories WHERE application_id IS NOT NULL AND created_at IS NOT NULL
), evenings AS (
    SELECT source_db, to_department_id,
           unnest(range(
               greatest(created_at::DATE, DATE '2023-10-01'), least(moved_on, DATE '2026-09-01'), INTERVAL 1 DAY
           ))::DATE AS day
    FROM steps
    WHERE NOT EXISTS (
        FROM lookups s
        WHERE s.list_name = 'statuses' AND s.id = status_id AND s.title IN ('Delivered', 'Refused', 'Withdrawn')
    )
)
SELECT source_db, to_department_id, day, count(*) AS open_applications FROM evenings GROUP BY ALL
