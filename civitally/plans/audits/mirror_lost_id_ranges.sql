WITH expected AS (
    SELECT id, row_number() OVER (ORDER BY id) AS place
    FROM arms_applications WHERE id <= (SELECT max(id) FROM arms_mirror)
), lost AS (
    SELECT id, place - row_number() OVER (ORDER BY id) AS run FROM expected ANTI JOIN arms_mirror USING (id)
)
SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS lost_rows FROM lost GROUP BY run
