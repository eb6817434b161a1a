WITH days AS (
    SELECT district_id, created_at::DATE AS day, count(*) AS apps
    FROM vehicle_applications WHERE created_at IS NOT NULL GROUP BY ALL
)
SELECT d.district_id, d.day, d.apps AS apps_1d,
       (sum(e.apps) FILTER (d.day - e.day < 7))::BIGINT AS apps_7d,
       (sum(e.apps) FILTER (d.day - e.day < 30))::BIGINT AS apps_30d,
       (sum(e.apps) FILTER (d.day - e.day < 365))::BIGINT AS apps_365d
FROM days d JOIN days e ON e.district_id IS NOT DISTINCT FROM d.district_id AND e.day <= d.day
GROUP BY ALL
