SELECT concat(1 - grouping(system_name), 1 - grouping(year), 1 - grouping(gender), 1 - grouping(service),
              1 - grouping(payment), 1 - grouping(district)) AS filters,
       system_name, year, gender, service, payment, district,
       sum(apps)::BIGINT AS apps, sum(rev)::DECIMAL(25,2) AS rev, sum(male)::BIGINT AS male_apps
FROM (SELECT *, split_part(ym, '-', 1) AS year, if(gender = 'Male', apps, 0) AS male FROM office_tallies)
GROUP BY CUBE (system_name, year, gender, service, payment, district)
HAVING count(*) > 0
