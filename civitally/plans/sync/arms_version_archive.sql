WITH opened AS (SELECT * FROM arms_applications EXCEPT SELECT * FROM arms_mirror),
versions AS (
    SELECT *, 1 AS opened_by,
           CASE WHEN id IN (SELECT id FROM opened) THEN 'changed'
                WHEN id NOT IN (SELECT id FROM arms_applications) THEN 'deleted' END AS closed_as
    FROM arms_mirror
    UNION ALL
    SELECT *, 2, NULL FROM opened
)
SELECT id, opened_by, if(closed_as IS NULL, NULL, 2) AS closed_by, closed_as, district_id_applied_from_title,
       application_type_title, applicant_gender_id, application_created_at, is_police_verified, is_payment_done,
       total_amount::DOUBLE AS total_amount, payment_paid_at, is_printed, is_application_completed, applicant_name,
       applicant_contact_no
FROM versions
