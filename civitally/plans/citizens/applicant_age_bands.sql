WITH applications(system_name, dob, gender_id, applied_on) AS (
    SELECT 'arms', applicant_dob, applicant_gender_id, application_created_at::DATE FROM arms_applications
    UNION ALL SELECT 'vehicle', dob, gender_id, created_at::DATE FROM vehicle_applications
    UNION ALL SELECT 'hunting', applicant_dob, applicant_gender_id, created_at::DATE FROM hunting_applications
), aged AS (
    SELECT *, year(applied_on) - year(dob) - (strftime(applied_on, '%m%d') < strftime(dob, '%m%d'))::INT AS age
    FROM applications
)
SELECT system_name, CASE gender_id WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' WHEN 3 THEN 'Transgender' END AS gender,
       if(dob <= applied_on, age // 10 * 10, NULL)::INT AS age_from, count(*) AS apps
FROM aged
GROUP BY ALL
