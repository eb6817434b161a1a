WITH receipts AS (
    SELECT source_db, application_id, sum(total_amount) AS amount
    FROM vouchers WHERE payment_date IS NOT NULL AND lower(voucher_payment_status) = 'paid' GROUP BY ALL
), stacked AS (
    SELECT 'arms' AS system_name, id, application_created_at::DATE AS applied_on,
           district_id_applied_from_title AS district, applicant_gender_id AS gender_id,
           application_type_title AS service, is_payment_done = 1 AS is_paid,
           CASE WHEN is_payment_done = 1 AND isfinite(total_amount) THEN total_amount::DOUBLE::DECIMAL(25,2) ELSE 0 END
               AS amount
    FROM arms_applications
    UNION ALL
    SELECT 'driving', id, applied_date, district_name, gender_id, license_type, is_paid, licensing_fee
    FROM (SELECT * FROM driving_licenses QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
    UNION ALL
    SELECT 'vehicle', a.id, a.created_at::DATE, d.title, a.gender_id, s.title, r.application_id IS NOT NULL, r.amount
    FROM vehicle_applications a
    LEFT JOIN lookups d ON d.list_name = 'districts' AND d.id = a.district_id
    LEFT JOIN lookups s ON s.list_name = 'services' AND s.id = a.service_id
    LEFT JOIN receipts r ON r.source_db = 'vehicle' AND r.application_id = a.id
    UNION ALL
    SELECT 'hunting', a.id, a.created_at::DATE, d.title, a.applicant_gender_id, a.application_type_id::VARCHAR,
           r.application_id IS NOT NULL, r.amount
    FROM hunting_applications a
    LEFT JOIN lookups d ON d.list_name = 'districts' AND d.id = a.permanent_district_id
    LEFT JOIN receipts r ON r.source_db = 'hunting' AND r.application_id = a.id
), facts AS (
    SELECT system_name, id AS application_id, applied_on, district,
           CASE gender_id WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' WHEN 3 THEN 'Transgender' END AS gender,
           service, coalesce(is_paid, false) AS is_paid,
           coalesce(CASE WHEN is_paid THEN amount END, 0)::DECIMAL(25,2) AS amount
    FROM stacked
)
SELECT * FROM facts
