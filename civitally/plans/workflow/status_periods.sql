WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY source_db, application_id ORDER BY created_at, id) AS step_no,
           step_no - row_number() OVER (PARTITION BY source_db, application_id, status_id ORDER BY created_at, id)
               AS stay
    FROM application_histories WHERE application_id IS NOT NULL AND created_at IS NOT NULL
), stays AS (
    SELECT source_db, application_id, status_id, min(step_no) AS first_step, min(created_at) AS valid_from,
           count(*) AS history_rows
    FROM steps GROUP BY source_db, application_id, status_id, stay
)
SELECT source_db, application_id, row_number() OVER timeline AS period_no, status_id, valid_from,
       lead(valid_from) OVER timeline AS valid_to, history_rows
FROM stays
WINDOW timeline AS (PARTITION BY source_db, application_id ORDER BY first_step)
