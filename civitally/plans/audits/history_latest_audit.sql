WITH compared AS (
    SELECT a.id AS application_id,
           (SELECT count(*) FROM application_history_latest n WHERE n.application_id = a.id) AS note_rows,
           (SELECT max(updated_at) FROM application_history_latest n WHERE n.application_id = a.id) AS noted_at,
           (SELECT max(updated_at) FROM application_histories h WHERE h.application_id = a.id AND source_db = 'vehicle')
               AS actual_at
    FROM vehicle_applications a
)
SELECT application_id,
       CASE WHEN note_rows = 0 THEN 'missing' WHEN note_rows > 1 THEN 'repeated' WHEN noted_at IS NULL THEN 'undated'
            WHEN actual_at IS NULL THEN 'no_history' WHEN noted_at < actual_at THEN 'behind'
            WHEN noted_at > actual_at THEN 'ahead' END AS finding,
       note_rows, noted_at, actual_at
FROM compared
WHERE finding IS NOT NULL
