WITH judged AS (
    SELECT *, CASE
        WHEN coalesce(cnic, '') = '' THEN 'missing_cnic'
        WHEN dob <> '' AND (
            NOT regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR dob < '0001' OR try_cast(dob AS DATE) IS NULL
        ) THEN 'bad_dob'
        WHEN validity_years <> '' AND NOT regexp_full_match(validity_years, '[0-9]{1,9}') THEN 'bad_validity'
        WHEN length(address) > 255 THEN 'address_too_long'
    END AS reason
    FROM driving_licenses
)
SELECT id, updated_at, if(reason IS NULL, 'loaded', 'rejected') AS outcome, reason,
       if(reason IS NULL, try_cast(dob AS DATE), NULL) AS dob,
       if(reason IS NULL, try_cast(validity_years AS INT), NULL) AS validity_years
FROM judged
