WITH records AS (
    SELECT DISTINCT regexp_replace(cnic, '[^0-9]', '', 'g') AS citizen, dob, lower(trim(applicant_name, ' ')) AS name
    FROM (
        SELECT cnic, dob, applicant_name FROM vehicle_applications
        UNION ALL SELECT cnic, dob, applicant_name FROM owners
    )
    WHERE length(citizen) = 13 AND citizen <> '0000000000000' AND name <> ''
)
SELECT a.citizen AS citizen_a, b.citizen AS citizen_b, min((a.name <> b.name)::INT) AS name_distance
FROM records a JOIN records b ON a.dob = b.dob AND a.citizen < b.citizen
-- DuckDB's levenshtein counts bytes, so one edit is spelled out in code points: equal before it, and equal after it.
WHERE list_bool_or([
    left(a.name, same) = left(b.name, same) AND (
        a.name[same + 2:] = b.name[same + 2:] OR a.name[same + 1:] = b.name[same + 2:]
        OR a.name[same + 2:] = b.name[same + 1:]
    )
    FOR same IN range(length(a.name) + 1)
])
GROUP BY ALL
