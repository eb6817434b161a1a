WITH h AS (
    SELECT * FROM application_histories WHERE source_db = 'hunting'
    QUALIFY id = max(id) OVER (PARTITION BY application_id)
), v AS (
    SELECT * FROM vouchers WHERE source_db = 'hunting' QUALIFY id = max(id) OVER (PARTITION BY application_id)
)
SELECT a.id AS application_id, a.user_id, a.application_type_id,
       trunc((20260901 - strftime(a.applicant_dob, '%Y%m%d')::INT) / 10000)::INT AS age, a.permanent_address,
       CASE a.applicant_gender_id WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' WHEN 3 THEN 'Transgender' END AS gender,
       a.created_at AS application_start_date,
       a.updated_at AS application_last_updated, a.application_status AS status_id, s.title AS status_title,
       h.created_at AS status_created_date, h.updated_at AS status_update_date,
       a.permanent_district_id AS district_id, NULL::VARCHAR AS district_title, a.applicant_cnic AS citizen_id,
       NULL::BIGINT AS profession_id, NULL::VARCHAR AS profession_title, NULL::VARCHAR AS qualification,
       v.total_amount, v.payment_date, v.voucher_payment_status
FROM hunting_applications a
LEFT JOIN h ON h.application_id = a.id
LEFT JOIN v ON v.application_id = a.id
LEFT JOIN lookups s ON s.list_name = 'application_statuses' AND s.id = a.application_status
