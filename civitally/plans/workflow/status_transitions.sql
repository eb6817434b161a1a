WITH moves AS (
    SELECT source_db, application_id, status_id AS from_status_id, lead(status_id) OVER timeline AS to_status_id,
           (epoch_us(lead(created_at) OVER timeline) - epoch_us(created_at)) / 3600000000 AS hours
    FROM application_histories WHERE application_id IS NOT NULL AND created_at IS NOT NULL
    WINDOW timeline AS (PARTITION BY source_db, application_id ORDER BY created_at, id)
)
SELECT source_db, from_status_id, to_status_id, count(*) AS moves, count(DISTINCT application_id) AS applications,
       avg(hours) AS mean_hours, max(hours) AS max_hours
FROM moves WHERE hours IS NOT NULL
GROUP BY ALL
