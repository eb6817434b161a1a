WITH records AS (
    SELECT system_name AS tab, * FROM office_tallies UNION ALL SELECT NULL, * FROM office_tallies
), fixed(section, position, label) AS (
    VALUES ('total', 1, 'ALL'), ('gender', 1, 'Male'), ('gender', 2, 'Non-male'),
           ('year', 1, '2023'), ('year', 2, '2024'), ('year', 3, '2025'), ('year', 4, '2026')
), fixed_bars AS (
    SELECT tabs.tab, section, position, label, sum(apps) AS apps, sum(rev) AS rev
    FROM (SELECT * FROM (SELECT tab FROM records UNION SELECT NULL), fixed) tabs
    LEFT JOIN records r ON r.tab IS NOT DISTINCT FROM tabs.tab AND label = CASE section
        WHEN 'total' THEN 'ALL' WHEN 'year' THEN split_part(ym, '-', 1) ELSE if(gender = 'Male', 'Male', 'Non-male')
    END
    GROUP BY ALL
), candidates AS (
    SELECT tab, 'service' AS section, coalesce(service, 'Unknown') AS label, sum(apps) AS apps, sum(rev) AS rev
    FROM records GROUP BY ALL
    UNION ALL
    SELECT tab, 'district', coalesce(district, 'Unknown'), sum(apps), sum(rev) FROM records GROUP BY ALL
), top_bars AS (
    SELECT tab, section, row_number() OVER (PARTITION BY tab, section ORDER BY apps DESC, label) AS place,
           label, apps, rev
    FROM candidates
    QUALIFY place <= if(section = 'service', 8, 6)
)
SELECT tab, section, position::INT AS position, label, coalesce(apps, 0)::BIGINT AS apps,
       coalesce(rev, 0)::DECIMAL(25,2) AS rev
FROM (SELECT * FROM fixed_bars UNION ALL SELECT * FROM top_bars)
