SELECT *, count(*) OVER business_key - 1 AS removed
FROM application_histories
WINDOW business_key AS (PARTITION BY source_db, application_id, status_id, updated_at::DATE)
QUALIFY id = min(id) OVER business_key
