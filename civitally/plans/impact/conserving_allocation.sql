WITH districts AS (
    SELECT coalesce(district_id_applied_from_title, 'Unknown') AS district, count(*) AS district_apps,
           sum(count(*)) OVER () AS all_apps
    FROM arms_applications
    GROUP BY 1
), quotas AS (
    SELECT *, greatest(target_apps, 0)::HUGEINT AS total, total * district_apps // all_apps AS whole,
           total * district_apps % all_apps AS remainder
    FROM districts, service_targets
)
SELECT system_name, service, district,
       (whole + (row_number() OVER (service ORDER BY remainder DESC, district) <= total - sum(whole) OVER service)::INT)
           ::BIGINT AS apps
FROM quotas
WINDOW service AS (PARTITION BY system_name, service)
