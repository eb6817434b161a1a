SELECT * REPLACE (
    nullif(applicant_name, '') AS applicant_name, nullif(cnic, '') AS cnic, nullif(contact, '') AS contact,
    nullif(dob, '') AS dob, nullif(address, '') AS address, nullif(district_name, '') AS district_name,
    nullif(license_type, '') AS license_type, nullif(status, '') AS status,
    coalesce(licensing_fee, 0)::DECIMAL(15,2) AS licensing_fee, nullif(validity_years, '') AS validity_years,
    if(isnan(test_score), NULL, test_score) AS test_score, nullif(remarks, '') AS remarks
)
FROM driving_licenses
