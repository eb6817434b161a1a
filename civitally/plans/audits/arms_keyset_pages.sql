WITH preview AS (
    SELECT * FROM arms_applications ORDER BY id LIMIT 10
), first_page AS (
    SELECT * FROM arms_applications WHERE coalesce(id > (SELECT max(id) FROM arms_mirror), true) ORDER BY id LIMIT 1500
), second_page AS (
    SELECT * FROM arms_applications WHERE id > (SELECT max(id) FROM first_page) ORDER BY id LIMIT 1500
)
SELECT page, (row_number() OVER (PARTITION BY page ORDER BY id))::INT AS position, id, arms_license_id, applicant_cnic,
       applicant_name, applicant_father_name, weapon_type_title, bore_type_title, application_created_at
FROM (SELECT 0 AS page, * FROM preview UNION ALL SELECT 1, * FROM first_page UNION ALL SELECT 2, * FROM second_page)
