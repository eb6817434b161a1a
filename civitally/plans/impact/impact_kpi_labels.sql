WITH totals AS (
    SELECT district, coalesce(sum(apps), 0)::BIGINT AS n, coalesce(sum(rev), 0)::DECIMAL(25,2) AS r
    FROM (SELECT coalesce(district, 'Unknown') AS district, apps, rev FROM office_tallies)
    GROUP BY ROLLUP (district)
)
SELECT district, format('{:,}', n) AS apps_label,
       'PKR ' || if(r >= 1000000000, round(r * 0.000000001, 2) || 'B', round(r * 0.000001, 1) || 'M') AS revenue_label,
       if(24 * n >= 1000000, round(24 * n * 0.000001, 2) || 'M', format('{:,}', 24 * n)) || ' hrs' AS hours_label,
       if(30 * n >= 1000000, round(30 * n * 0.000001, 2) || 'M', format('{:,}', 30 * n)) || ' KM' AS km_label,
       if(90 * n >= 1000000, round(90 * n * 0.000001, 2) || 'M', format('{:,}', 90 * n)) || ' L' AS water_label,
       round(n * 0.011415, 2) || ' MT' AS co2_label,
       format('{:,}', round(3 * n / 8333)::BIGINT) || ' trees' AS trees_label
FROM totals
