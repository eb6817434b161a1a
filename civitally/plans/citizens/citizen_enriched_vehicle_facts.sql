WITH facts AS (
    SELECT a.id AS application_id, o.cnic, h.created_at::DATE AS status_created_date, total_amount, payment_date,
           regexp_replace(o.cnic, '[^0-9]', '', 'g') AS digits,
           if(length(digits) = 13 AND digits <> repeat('0', 13), digits, NULL) AS citizen_id
    FROM vehicle_applications a
    JOIN application_history_latest n ON n.application_id = a.id
    JOIN vouchers v ON v.application_id = a.id AND v.source_db = 'vehicle'
    LEFT JOIN application_histories h ON h.application_id = a.id AND h.source_db = 'vehicle'
    LEFT JOIN owners o ON o.vehicle_id = a.vehicle_id AND o.is_current IN (1, 2)
    WHERE payment_date IS NOT NULL AND lower(voucher_payment_status) = 'paid'
), professions AS (
    SELECT regexp_replace(applicant_cnic, '[^0-9]', '', 'g') AS citizen_id, profession_id
    FROM arms_applications
    WHERE profession_id IS NOT NULL
    GROUP BY citizen_id, profession_id
    QUALIFY row_number() OVER (PARTITION BY citizen_id ORDER BY count(*) DESC, profession_id) = 1
), titles AS (
    SELECT profession_id, trim(profession_title, ' ') AS title
    FROM arms_applications
    WHERE title <> ''
    GROUP BY profession_id, title
    QUALIFY row_number() OVER (PARTITION BY profession_id ORDER BY count(*) DESC, title) = 1
)
SELECT facts.* EXCLUDE (digits), profession_id::BIGINT AS profession_id, title AS profession_title,
       NULL::VARCHAR AS qualification
FROM facts LEFT JOIN professions USING (citizen_id) LEFT JOIN titles USING (profession_id)
