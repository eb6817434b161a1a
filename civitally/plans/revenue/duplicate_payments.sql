SELECT id AS voucher_id, source_db, application_id, total_amount, first(id) OVER charge AS first_voucher_id,
       (payment_date - first(payment_date) OVER charge)::INT AS days_after
FROM vouchers
WHERE payment_date IS NOT NULL AND lower(voucher_payment_status) = 'paid' AND application_id IS NOT NULL
  AND total_amount > 0
WINDOW charge AS (PARTITION BY source_db, application_id, total_amount, payment_nature ORDER BY payment_date, id)
QUALIFY row_number() OVER charge > 1
