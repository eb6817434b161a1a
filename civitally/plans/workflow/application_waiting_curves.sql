WITH applications AS (
    SELECT 'vehicle' AS source_db, id AS application_id, service_id, created_at FROM vehicle_applications
    UNION ALL SELECT 'hunting', id, application_type_id, created_at FROM hunting_applications
), ends AS (
    SELECT source_db, application_id, min(created_at)::DATE AS ended_on
    FROM application_histories
    WHERE created_at < '2026-09-01' AND status_id IN (
        SELECT id FROM lookups WHERE list_name = 'statuses' AND title IN ('Delivered', 'Refused', 'Withdrawn'))
    GROUP BY ALL
), counts AS (
    SELECT source_db, service_id, greatest(coalesce(ended_on, DATE '2026-09-01') - created_at::DATE, 0)::INT AS days,
           count(ended_on) AS ended, count(*) - count(ended_on) AS still_open
    FROM applications LEFT JOIN ends USING (source_db, application_id)
    WHERE created_at < '2026-09-01'
    GROUP BY ALL
), steps AS (
    SELECT source_db, service_id, days,
           (sum(ended + still_open) OVER (PARTITION BY source_db, service_id ORDER BY days DESC))::BIGINT AS reached,
           ended, still_open
    FROM counts
)
SELECT *, product(1 - ended / reached) OVER (PARTITION BY source_db, service_id ORDER BY days) AS waiting_share
FROM steps
