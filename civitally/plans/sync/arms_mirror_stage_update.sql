SELECT id, arms_license_uuid, applicant_cnic, applicant_dob, application_type_title, is_police_verified,
       application_created_at, approved_by_user_id, dc_user_id, so_user_id, is_gop_verified, is_rejected,
       is_deficient, is_payment_done, total_amount::DOUBLE AS total_amount, payment_paid_at, is_printed,
       print_queued_at, print_completed_at, print_dispatched_at, print_batch_received_at, print_card_received_at,
       application_closed_at, is_application_completed, applicant_name, applicant_contact_no
FROM (
    SELECT a.* REPLACE (
        if(m.id IS NULL, a.applicant_name, m.applicant_name) AS applicant_name,
        if(m.id IS NULL, a.applicant_contact_no, m.applicant_contact_no) AS applicant_contact_no
    )
    FROM arms_applications a LEFT JOIN arms_mirror m ON m.id = a.id
    UNION ALL
    SELECT * FROM arms_mirror WHERE id NOT IN (SELECT id FROM arms_applications)
)
