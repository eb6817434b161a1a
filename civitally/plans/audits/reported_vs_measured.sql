WITH applications(system_name, id, applied_on, amount) AS (
    SELECT 'arms', id, application_created_at::DATE,
           if(is_payment_done = 1 AND isfinite(total_amount), total_amount::DOUBLE, 0)::DECIMAL(25,2)
    FROM arms_applications
    UNION ALL
    SELECT 'driving', id, applied_date, if(is_paid, licensing_fee, 0)
    FROM (SELECT * FROM driving_licenses QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
    UNION ALL SELECT 'vehicle', id, created_at::DATE, NULL FROM vehicle_applications
    UNION ALL SELECT 'hunting', id, created_at::DATE, NULL FROM hunting_applications
), receipts AS (
    SELECT source_db AS system_name, application_id AS id, sum(total_amount) AS received
    FROM vouchers
    WHERE payment_date IS NOT NULL AND lower(voucher_payment_status) = 'paid' AND source_db IN ('vehicle', 'hunting')
    GROUP BY ALL
), measured AS (
    SELECT system_name, strftime(applied_on, '%Y-%m') AS ym, count(*) AS apps, sum(coalesce(amount, received)) AS rev
    FROM applications LEFT JOIN receipts USING (system_name, id)
    GROUP BY ALL
), reported AS (
    SELECT system_name, ym, sum(apps)::BIGINT AS apps, sum(rev) AS rev FROM office_tallies GROUP BY ALL
)
SELECT system_name, ym, coalesce(r.apps, 0) AS reported_apps, coalesce(r.rev, 0)::DECIMAL(25,2) AS reported_rev,
       coalesce(m.apps, 0) AS measured_apps, coalesce(m.rev, 0)::DECIMAL(25,2) AS measured_rev,
       reported_apps / m.apps AS coverage
FROM reported r FULL JOIN measured m USING (system_name, ym)
