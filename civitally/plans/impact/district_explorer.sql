WITH profile AS (
    SELECT coalesce(district_id_applied_from_title, 'Unknown') AS district, count(*) AS arms_apps,
           sum(if(is_payment_done = 1 AND isfinite(total_amount), total_amount::DOUBLE, 0)::DECIMAL(25,2))
               ::DOUBLE AS arms_revenue
    FROM arms_applications
    GROUP BY ALL
), reported AS (
    SELECT coalesce(district, 'Unknown') AS district, sum(apps) AS recorded
    FROM office_tallies WHERE system_name = 'hunting' GROUP BY ALL
), scale AS (
    SELECT coalesce(sum(target_apps), 0) / (SELECT nullif(count(*), 0) FROM arms_applications) AS factor
    FROM service_targets WHERE system_name = 'hunting'
)
SELECT (row_number() OVER (ORDER BY arms_apps DESC, district))::INT AS position, district,
       coalesce(recorded, floor(arms_apps * factor + 0.5)::BIGINT)::BIGINT AS apps, recorded IS NULL AS is_estimated,
       coalesce(nullif(arms_revenue * (apps / arms_apps), 0), 930 * apps) AS revenue,
       2500 * apps AS out_of_pocket, 2 * apps AS visits, 24 * apps AS hours_saved, 90 * apps AS water_saved,
       (0.011415 * apps)::DOUBLE AS co2_saved, 30 * apps AS km_saved
FROM scale, profile LEFT JOIN reported USING (district)
