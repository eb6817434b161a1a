WITH parties AS (
    SELECT a.id, a.user_id, a.service_id, a.service_type_id, a.district_id, a.created_at,
           if(a.cnic = o.cnic, a.applicant_name, o.applicant_name) AS applicant_name,
           if(a.cnic = o.cnic, a.father_name, o.father_name) AS father_name,
           o.cnic,
           if(a.cnic = o.cnic, a.contact, o.contact) AS applicant_contact,
           if(a.cnic = o.cnic, a.gender_id, o.gender_id) AS gender_id,
           if(a.cnic = o.cnic, a.current_address, o.current_address) AS current_address,
           if(a.cnic = o.cnic, a.dob, o.dob) AS dob,
           if(a.cnic = o.cnic, a.permanent_address, o.permanent_address) AS permanent_address
    FROM vehicle_applications a
    LEFT JOIN owners o ON o.vehicle_id = a.vehicle_id AND o.is_current IN (1, 2)
)
SELECT a.id AS application_id, user_id, service_id, service_type_id, applicant_name, father_name, cnic,
       applicant_contact, gender_id, current_address, dob,
       trunc((20260901 - strftime(dob, '%Y%m%d')::INT) / 10000)::INT AS age, permanent_address,
       CASE gender_id WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' WHEN 3 THEN 'Transgender' END AS gender,
       a.created_at::DATE AS application_start_date, h.updated_at::DATE AS application_last_updated,
       sv.id AS service_master_id, sv.title AS service_name, st.id AS status_id, st.title AS status_title,
       h.created_at::DATE AS status_created_date, h.updated_at::DATE AS status_update_date,
       (n.updated_at::DATE - h.created_at::DATE)::INT AS days, to_department_id, to_department_title,
       d.id AS district_id, d.title AS district_title, NULL::VARCHAR AS citizen_id, NULL::BIGINT AS profession_id,
       NULL::VARCHAR AS profession_title, NULL::VARCHAR AS qualification,
       total_amount, payment_date, voucher_payment_status, payment_mode, payment_nature
FROM parties a
JOIN application_history_latest n ON n.application_id = a.id
JOIN vouchers v ON v.application_id = a.id AND v.source_db = 'vehicle'
LEFT JOIN application_histories h ON h.application_id = a.id AND h.source_db = 'vehicle'
LEFT JOIN lookups sv ON sv.list_name = 'services' AND sv.id = a.service_id
LEFT JOIN lookups st ON st.list_name = 'statuses' AND st.id = h.status_id
LEFT JOIN lookups d ON d.list_name = 'districts' AND d.id = a.district_id
WHERE payment_date IS NOT NULL AND lower(voucher_payment_status) = 'paid'
