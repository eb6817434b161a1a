WITH posts AS (
    SELECT application_id, first(updated_at::DATE ORDER BY h.id DESC) AS last_posted, max(updated_at::DATE) AS latest,
           count(DISTINCT (s.id, updated_at::DATE)) AS days
    FROM application_histories h LEFT JOIN lookups s ON s.list_name = 'statuses' AND s.id = h.status_id
    WHERE source_db = 'hunting'
    GROUP BY application_id
), bills AS (
    SELECT application_id, first(total_amount ORDER BY id DESC) AS last_billed, bool_or(is_paid) AS has_paid,
           first(total_amount ORDER BY id DESC) FILTER (is_paid) AS last_paid
    FROM (SELECT *, payment_date IS NOT NULL AND lower(voucher_payment_status) = 'paid' AS is_paid FROM vouchers)
    WHERE source_db = 'hunting'
    GROUP BY application_id
)
SELECT id AS application_id, last_posted AS snapshot_update_date, last_billed AS snapshot_amount,
       if(has_paid, coalesce(days, 1), 0) AS history_rows, if(has_paid, latest, NULL) AS history_update_date,
       last_paid AS history_amount,
       CASE WHEN history_rows = 0 THEN 'unpaid'
            WHEN last_billed IS DISTINCT FROM last_paid THEN 'amount'
            WHEN last_posted IS DISTINCT FROM latest THEN 'day'
            ELSE 'agree' END AS finding
FROM hunting_applications
LEFT JOIN posts ON posts.application_id = id
LEFT JOIN bills ON bills.application_id = id
