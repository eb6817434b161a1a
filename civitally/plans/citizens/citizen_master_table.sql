WITH stacked(cnic, name, dob, gender_id, phone, profession_id) AS (
    SELECT applicant_cnic, applicant_name, applicant_dob, applicant_gender_id, applicant_contact_no, profession_id
    FROM arms_applications
    UNION ALL SELECT cnic, applicant_name, dob, gender_id, contact, NULL FROM vehicle_applications
    UNION ALL SELECT cnic, applicant_name, dob, gender_id, contact, NULL FROM owners
    UNION ALL SELECT applicant_cnic, NULL, applicant_dob, applicant_gender_id, NULL, NULL FROM hunting_applications
    UNION ALL
    SELECT cnic, applicant_name, if(regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), TRY_CAST(dob AS DATE), NULL),
           gender_id, contact, NULL
    FROM driving_licenses
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
), digits AS (
    SELECT * REPLACE (regexp_replace(cnic, '[^0-9]', '', 'g') AS cnic, regexp_replace(phone, '[^0-9]', '', 'g') AS phone)
    FROM stacked
), usable AS (
    SELECT cnic AS citizen, nullif(trim(name, ' '), '') AS name,
           if(dob > '1900-01-01' AND dob <= '2026-09-01', dob, NULL) AS dob,
           if(gender_id IN (1, 2, 3), gender_id, NULL)::INT AS gender_id,
           if(length(phone) = 11 AND phone <> repeat('0', 11), phone, NULL) AS phone,
           profession_id::BIGINT AS profession_id
    FROM digits
    WHERE length(cnic) = 13 AND cnic <> repeat('0', 13)
), voted AS (
    SELECT *, count(name) OVER (PARTITION BY citizen, name) AS names, count(dob) OVER (PARTITION BY citizen, dob) AS dobs,
           count(gender_id) OVER (PARTITION BY citizen, gender_id) AS genders,
           count(phone) OVER (PARTITION BY citizen, phone) AS phones,
           count(profession_id) OVER (PARTITION BY citizen, profession_id) AS professions
    FROM usable
)
SELECT citizen, first(name ORDER BY names DESC, name) AS name, first(dob ORDER BY dobs DESC, dob) AS dob,
       first(gender_id ORDER BY genders DESC, gender_id) AS gender_id, first(phone ORDER BY phones DESC, phone) AS phone,
       first(profession_id ORDER BY professions DESC, profession_id) AS profession_id, count(*) AS records,
       (count(DISTINCT name) > 1)::INT + (count(DISTINCT dob) > 1)::INT + (count(DISTINCT gender_id) > 1)::INT
           + (count(DISTINCT phone) > 1)::INT + (count(DISTINCT profession_id) > 1)::INT AS disputed_fields
FROM voted
GROUP BY citizen
