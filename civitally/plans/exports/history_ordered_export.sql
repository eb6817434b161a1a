SELECT row_number() OVER (ORDER BY source_db, application_id NULLS FIRST, id) AS position,
       id, source_db, application_id, status_id, created_at
FROM application_histories
