SELECT a.*, o.id AS id_2, o.vehicle_id AS vehicle_id_2, o.is_current, o.applicant_name AS applicant_name_2,
       o.father_name AS father_name_2, o.cnic AS cnic_2, o.contact AS contact_2, o.gender_id AS gender_id_2,
       o.current_address AS current_address_2, o.dob AS dob_2, o.permanent_address AS permanent_address_2,
       o.created_at AS created_at_2
FROM vehicle_applications a
LEFT JOIN owners o ON o.vehicle_id = a.vehicle_id AND o.is_current IN (1, 2)
