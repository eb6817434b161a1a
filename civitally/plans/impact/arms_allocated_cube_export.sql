WITH districts AS (
    SELECT coalesce(district_id_applied_from_title, 'Unknown') AS district, count(*) AS district_apps,
           sum(count(*)) OVER () AS all_apps
    FROM arms_applications
    GROUP BY 1
), months AS (
    SELECT strftime(month, '%Y-%m') AS ym, year(month) AS year,
           count(*) OVER (PARTITION BY year(month)) AS months_in_year
    FROM generate_series(DATE '2023-10-01', DATE '2026-08-01', INTERVAL 1 MONTH) calendar(month)
), years AS (
    SELECT year(application_created_at) AS year, count(*) AS year_apps FROM arms_applications GROUP BY ALL
), services AS (
    SELECT *, sum(target_apps) OVER () AS system_apps FROM service_targets WHERE system_name = 'arms'
    QUALIFY system_apps > 0
), cells AS (
    SELECT *, greatest(1, trunc(district_apps * (coalesce(year_apps, 0) / all_apps))) AS in_year,
           greatest(1, trunc(in_year / months_in_year)) AS in_month,
           greatest(1, trunc(in_month * (target_apps / system_apps))) AS cell,
           trunc(cell * 0.6::DOUBLE) AS paid
    FROM districts, services, months LEFT JOIN years USING (year)
)
SELECT ym, district, service, 'Paid' AS payment, paid::BIGINT AS apps, paid * (target_revenue / target_apps) AS rev
FROM cells WHERE paid > 0
UNION ALL
SELECT ym, district, service, 'Pending', (cell - paid)::BIGINT, 0 FROM cells WHERE cell > paid
