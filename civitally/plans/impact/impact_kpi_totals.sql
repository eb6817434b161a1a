WITH totals AS (
    SELECT tab, period, coalesce(sum(apps), 0)::BIGINT AS apps, coalesce(sum(rev), 0)::DECIMAL(25,2) AS rev,
           coalesce(sum(apps) FILTER (gender = 'Male'), 0)::BIGINT AS male_apps
    FROM (
        SELECT tab, unnest(['ALL', '2023', '2024', '2025', '2026', '2027']) AS period
        FROM unnest(['ALL', 'arms', 'vehicle', 'driving', 'hunting']) tabs(tab)
    )
    LEFT JOIN office_tallies ON tab IN ('ALL', system_name) AND (period = 'ALL' OR starts_with(ym, period))
    GROUP BY tab, period
)
SELECT *, apps - male_apps AS non_male_apps, 2500 * male_apps + 4000 * non_male_apps AS out_of_pocket,
       2 * apps AS visits, 24 * apps AS hours_saved, 3 * apps AS paper_saved, 90 * apps AS water_saved,
       (0.011415 * apps)::DOUBLE AS co2_saved, 3 * apps / 8333 AS trees_saved, 30 * apps AS km_saved,
       (0.1 * apps)::DOUBLE AS kwh_saved
FROM totals
