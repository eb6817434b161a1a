SELECT a.id AS application_id, a.user_id, a.application_type_id,
       trunc((20260901 - strftime(a.applicant_dob, '%Y%m%d')::INT) / 10000)::INT AS age,
       nullif(a.permanent_address, '') AS permanent_address,
       CASE a.applicant_gender_id WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' WHEN 3 THEN 'Transgender' END AS gender,
       a.created_at::DATE AS application_start_date, h.updated_at::DATE AS application_last_updated,
       s.id AS status_id, nullif(s.title, '') AS status_title,
       h.created_at::DATE AS status_created_date, h.updated_at::DATE AS status_update_date,
       NULL::BIGINT AS district_id, NULL::VARCHAR AS district_title, NULL::VARCHAR AS citizen_id,
       NULL::BIGINT AS profession_id, NULL::VARCHAR AS profession_title, NULL::VARCHAR AS qualification,
       v.total_amount, v.payment_date, v.voucher_payment_status
FROM hunting_applications a
JOIN vouchers v ON v.application_id = a.id AND v.source_db = 'hunting'
LEFT JOIN application_histories h ON h.application_id = a.id AND h.source_db = 'hunting'
LEFT JOIN lookups s ON s.list_name = 'statuses' AND s.id = h.status_id
WHERE payment_date IS NOT NULL AND lower(voucher_payment_status) = 'paid'
QUALIFY row_number() OVER (PARTITION BY a.id, s.id, h.updated_at::DATE ORDER BY h.id DESC, v.id DESC) = 1
