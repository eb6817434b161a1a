WITH delivery AS (
    SELECT 'arms' AS system_name, strftime(application_created_at, '%Y-%m') AS ym,
           district_id_applied_from_title AS district,
           CASE applicant_gender_id WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' WHEN 3 THEN 'Transgender' END AS gender,
           application_type_title AS service, if(is_payment_done = 1, 'Paid', 'Pending') AS payment,
           if(is_payment_done = 1, 'Completed', 'In Progress') AS status, 1 AS apps,
           CASE WHEN is_payment_done = 1 AND isfinite(total_amount) THEN total_amount::DOUBLE::DECIMAL(25,2) END AS rev
    FROM arms_applications
    WHERE application_created_at >= '2026-01-01'
), records AS (
    SELECT *, true AS restated FROM delivery
    UNION ALL BY NAME SELECT *, false AS restated FROM office_tallies ANTI JOIN delivery USING (system_name, ym)
)
SELECT system_name, ym, coalesce(district, 'Unknown') AS district, gender, service, payment, status,
       sum(apps)::BIGINT AS apps, coalesce(sum(rev), 0)::DECIMAL(25,2) AS rev, restated
FROM records
GROUP BY ALL
