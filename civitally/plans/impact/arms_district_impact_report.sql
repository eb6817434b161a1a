WITH totals AS (
    SELECT coalesce(district_id_applied_from_title, 'Unknown') AS district, count(*) AS apps,
           sum(if(is_payment_done = 1 AND isfinite(total_amount), total_amount::DOUBLE, 0)::DECIMAL(25,2))
               ::DECIMAL(25,2) AS revenue,
           count(*) FILTER (applicant_gender_id = 1) AS male_apps,
           count(*) FILTER (applicant_gender_id = 2) AS female_apps
    FROM arms_applications
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY apps DESC, district))::INT AS position, *,
       2500 * male_apps + 4000 * (apps - male_apps) AS out_of_pocket, 2 * apps AS visits, 24 * apps AS hours_saved,
       3 * apps AS paper_saved, 90 * apps AS water_saved, round(0.011415 * apps, 2)::DECIMAL(20,2) AS co2_saved,
       (3 * apps / 8333)::DECIMAL(20,2) AS trees_saved, 30 * apps AS km_saved, (0.1 * apps)::DECIMAL(20,1) AS kwh_saved
FROM totals
