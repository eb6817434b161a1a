SELECT v.id AS voucher_id, v.source_db, v.application_id, v.payment_date, h.id AS history_id, h.status_id,
       h.to_department_id
FROM vouchers v
LEFT JOIN application_histories h
       ON h.source_db = v.source_db AND h.application_id = v.application_id AND h.created_at::DATE <= v.payment_date
WHERE payment_date IS NOT NULL AND lower(voucher_payment_status) = 'paid'
QUALIFY row_number() OVER (PARTITION BY v.id ORDER BY h.created_at DESC, h.id DESC) = 1
