WITH districts AS (
    SELECT coalesce(district_id_applied_from_title, 'Unknown') AS district, count(*) AS district_apps,
           sum(count(*)) OVER () AS all_apps
    FROM arms_applications
    GROUP BY 1
), months AS (
    SELECT strftime(month, '%Y-%m') AS ym, year(month) AS year,
           count(*) OVER (PARTITION BY year(month)) AS months_in_year
    FROM generate_series(DATE '2023-10-01', DATE '2026-08-01', INTERVAL 1 MONTH) calendar(month)
), services AS (
    SELECT *, sum(target_apps) OVER (PARTITION BY system_name) AS system_apps FROM service_targets
    QUALIFY system_apps > 0
), cells AS (
    SELECT *, trunc(system_apps * (district_apps / all_apps)) AS in_district,
           greatest(1, trunc(in_district * [0.05, 0.35, 0.42, 0.18][year - 2022]::DOUBLE)) AS in_year,
           greatest(1, trunc(in_year / months_in_year)) AS in_month,
           greatest(1, trunc(in_month * (target_apps / system_apps))) AS cell,
           trunc(cell * 0.75::DOUBLE) AS paid
    FROM districts, months, services
)
SELECT system_name, ym, district, service, 'Paid' AS payment, 'Completed' AS status, paid::BIGINT AS apps,
       paid * (target_revenue / target_apps) AS rev
FROM cells WHERE paid > 0
UNION ALL
SELECT system_name, ym, district, service, 'Pending', 'In Progress', (cell - paid)::BIGINT, 0
FROM cells WHERE cell > paid
