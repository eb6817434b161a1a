SELECT level, label, coalesce(apps, 0)::BIGINT AS apps, coalesce(rev, 0)::DECIMAL(25,2) AS rev
FROM (
    SELECT 'total' AS level, NULL AS label, sum(apps) AS apps, sum(rev) AS rev FROM office_tallies
    UNION ALL SELECT 'service', service, sum(apps), sum(rev) FROM office_tallies GROUP BY service
    UNION ALL SELECT 'district', district, sum(apps), sum(rev) FROM office_tallies GROUP BY district
    UNION ALL
    SELECT 'year', year, sum(apps), sum(rev)
    FROM unnest(['2023', '2024', '2025', '2026']) years(year) LEFT JOIN office_tallies ON split_part(ym, '-', 1) = year
    GROUP BY year
)
