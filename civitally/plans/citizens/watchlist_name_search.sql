WITH written(register, name) AS (
    SELECT 'rejected', applicant_name FROM arms_applications WHERE is_rejected = 1
    UNION ALL SELECT 'other', applicant_name FROM vehicle_applications
    UNION ALL SELECT 'other', applicant_name FROM owners
    UNION ALL SELECT 'other', first(applicant_name ORDER BY updated_at DESC) FROM driving_licenses GROUP BY id
), lowered AS (
    -- Unicode's two default rules that lower() lacks: the dot of a capital I stays, and a word ends in a final sigma.
    SELECT register, lower(replace(regexp_replace(name, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'), 'İ', 'i' || chr(775))) AS name
    FROM written
    WHERE name IS NOT NULL
), texts(search_text) AS (
    SELECT unnest(list_append(string_split(name, ' '), name)) FROM lowered WHERE register = 'rejected'
    UNION SELECT ''
), names AS (
    SELECT name, count(*) AS records FROM lowered WHERE register = 'other' GROUP BY name
)
SELECT search_text, name, coalesce(records, 0) AS records
FROM texts LEFT JOIN names ON contains(name, search_text)
