SELECT id AS voucher_id, application_id, payment_date, total_amount,
       min(payment_date) OVER (PARTITION BY application_id) < '2026-01-01' AS application_loaded
FROM vouchers
WHERE source_db = 'vehicle' AND payment_date IS NOT NULL AND lower(voucher_payment_status) = 'paid'
  AND application_id IN (SELECT id FROM vehicle_applications)
  AND application_id IN (SELECT application_id FROM application_history_latest)
QUALIFY payment_date >= '2026-01-01'
    AND application_id <= max(application_id) FILTER (payment_date < '2026-01-01') OVER ()
