WITH timed AS (
    SELECT a.id, a.district_id, a.service_id, (max(n.updated_at)::DATE - a.created_at::DATE)::INT AS days
    FROM vehicle_applications a LEFT JOIN application_history_latest n ON n.application_id = a.id
    GROUP BY a.id, a.district_id, a.service_id, a.created_at
)
SELECT district_id, service_id, count(*) AS applications, count(days) AS timed, avg(days) AS mean_days,
       list(days ORDER BY days NULLS LAST)[(count(days) + 1) // 2] AS median_days,
       list(days ORDER BY days NULLS LAST)[(9 * count(days) + 9) // 10] AS p90_days
FROM timed
GROUP BY district_id, service_id
