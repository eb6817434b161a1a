WITH counts AS (
    SELECT count(*) AS total,
           count(*) FILTER (is_nadra_verified = 1) AS is_nadra_verified,
           count(*) FILTER (is_police_verified = 1) AS is_police_verified,
           count(*) FILTER (is_printed = 1) AS is_printed,
           count(*) FILTER (is_govt_employee = 1) AS is_govt_employee,
           count(*) FILTER (is_lea_personnel = 1) AS is_lea_personnel
    FROM arms_applications
)
SELECT flag, flagged, total, 100 * flagged / nullif(total, 0) AS percent
FROM counts UNPIVOT (flagged FOR flag IN (COLUMNS(* EXCLUDE (total))))
