WITH RECURSIVE uses AS (
    SELECT DISTINCT regexp_replace(cnic, '[^0-9]', '', 'g') AS citizen,
           regexp_replace(contact, '[^0-9]', '', 'g') AS phone
    FROM (
        SELECT cnic, contact FROM vehicle_applications
        UNION ALL SELECT cnic, contact FROM owners
        UNION ALL SELECT applicant_cnic, applicant_contact_no FROM arms_applications
        UNION ALL SELECT cnic, contact FROM driving_licenses
    )
    WHERE length(citizen) = 13 AND citizen <> '0000000000000'
), links AS (
    SELECT DISTINCT a.citizen, b.citizen AS other
    FROM uses a JOIN uses b USING (phone) WHERE length(phone) = 11 AND phone <> '00000000000'
), reachable(origin, citizen) AS (
    SELECT citizen, citizen FROM uses
    UNION
    SELECT origin, other FROM reachable JOIN links USING (citizen) WHERE other > origin
)
SELECT citizen, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reachable
GROUP BY citizen
