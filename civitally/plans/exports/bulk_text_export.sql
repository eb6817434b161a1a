WITH as_text AS (
    SELECT [
        id::VARCHAR, previous_id::VARCHAR, applicant_name, cnic, contact, gender_id::VARCHAR, dob, address,
        district_name, license_type, status, licensing_fee::VARCHAR, is_paid::INT::VARCHAR, validity_years,
        if(isnan(test_score), 'nan', test_score::VARCHAR),
        if(octet_length(is_fit) = 1, if(hex(is_fit) = '00', '0', '1'), lower(hex(is_fit))),
        if(octet_length(photo_digest) = 1, if(hex(photo_digest) = '00', '0', '1'), lower(hex(photo_digest))),
        remarks, applied_date::VARCHAR, issued_date::VARCHAR, strftime(updated_at, '%Y-%m-%d %H:%M:%S'),
        'driving_licenses'
    ] AS fields
    FROM driving_licenses
)
SELECT array_to_string([
    coalesce(replace(replace(replace(replace(field, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N')
    FOR field IN fields
], chr(9)) AS line
FROM as_text
