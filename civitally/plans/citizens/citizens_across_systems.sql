WITH applications(system_name, cnic) AS (
    SELECT 'arms', applicant_cnic FROM arms_applications
    UNION ALL SELECT 'vehicle', cnic FROM vehicle_applications
    UNION ALL SELECT 'hunting', applicant_cnic FROM hunting_applications
    UNION ALL
    SELECT 'driving', cnic
    FROM (SELECT * FROM driving_licenses QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
)
SELECT regexp_replace(cnic, '[^0-9]', '', 'g') AS citizen,
       count(*) FILTER (system_name = 'arms') AS arms_apps, count(*) FILTER (system_name = 'vehicle') AS vehicle_apps,
       count(*) FILTER (system_name = 'driving') AS driving_apps,
       count(*) FILTER (system_name = 'hunting') AS hunting_apps, count(DISTINCT system_name)::INT AS systems_used
FROM applications
WHERE length(citizen) = 13 AND citizen <> '0000000000000'
GROUP BY ALL
