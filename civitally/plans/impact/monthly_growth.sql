WITH months AS (
    SELECT system_name, coalesce(district, 'Unknown') AS district, ym, sum(apps)::BIGINT AS apps,
           sum(rev)::DECIMAL(25,2) AS rev
    FROM office_tallies WHERE regexp_full_match(ym, '[0-9]{4}-(0[1-9]|1[0-2])') GROUP BY ALL
)
SELECT m.*, (sum(m.apps) OVER series)::BIGINT AS running_apps, (sum(m.rev) OVER series)::DECIMAL(25,2) AS running_rev,
       earlier.apps AS apps_year_before, m.apps / nullif(earlier.apps, 0) - 1 AS growth
FROM months m
LEFT JOIN months earlier ON earlier.system_name = m.system_name AND earlier.district = m.district
                        AND earlier.ym = printf('%04d', try_cast(m.ym[:4] AS INT) - 1) || m.ym[5:]
WINDOW series AS (PARTITION BY m.system_name, m.district ORDER BY m.ym)
