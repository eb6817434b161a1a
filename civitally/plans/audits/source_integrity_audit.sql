WITH a AS (
    SELECT 'vehicle' AS source_db, id AS application_id FROM vehicle_applications
    UNION ALL SELECT 'hunting', id FROM hunting_applications
), tested(source_db, check_name, passed) AS (
    SELECT source_db, 'history_without_application',
           EXISTS (FROM a WHERE a.source_db = h.source_db AND a.application_id = h.application_id)
    FROM application_histories h
    UNION ALL
    SELECT source_db, 'voucher_without_application',
           EXISTS (FROM a WHERE a.source_db = v.source_db AND a.application_id = v.application_id)
    FROM vouchers v
    UNION ALL
    SELECT source_db, 'application_without_history',
           EXISTS (FROM application_histories h WHERE a.source_db = h.source_db AND a.application_id = h.application_id)
    FROM a
    UNION ALL
    SELECT source_db, 'application_without_voucher',
           EXISTS (FROM vouchers v WHERE a.source_db = v.source_db AND a.application_id = v.application_id)
    FROM a
    UNION ALL
    SELECT source_db, 'history_unknown_status',
           EXISTS (FROM lookups s WHERE list_name = 'statuses' AND s.id = status_id)
    FROM application_histories
    UNION ALL
    SELECT source_db, 'paid_without_date',
           payment_date IS NOT NULL OR lower(voucher_payment_status) IS DISTINCT FROM 'paid'
    FROM vouchers
)
SELECT source_db, check_name, count(passed) AS checked, count(*) FILTER (NOT passed) AS failed
FROM (
    SELECT source_db, unnest([
        'history_without_application', 'voucher_without_application', 'application_without_history',
        'application_without_voucher', 'history_unknown_status', 'paid_without_date'
    ]) AS check_name
    FROM (VALUES ('vehicle'), ('hunting')) systems(source_db)
)
LEFT JOIN tested USING (source_db, check_name)
GROUP BY ALL
