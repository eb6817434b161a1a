WITH paid AS (
    SELECT v.id, a.service_id, v.total_amount, count(n.application_id) AS appearances
    FROM vouchers v
    JOIN vehicle_applications a ON a.id = v.application_id
    LEFT JOIN application_history_latest n ON n.application_id = a.id
    LEFT JOIN application_histories h ON h.application_id = a.id AND h.source_db = 'vehicle'
    LEFT JOIN owners o ON o.vehicle_id = a.vehicle_id AND o.is_current IN (1, 2)
    WHERE v.source_db = 'vehicle' AND payment_date IS NOT NULL AND lower(voucher_payment_status) = 'paid'
    GROUP BY ALL
)
SELECT service_id, count(*) AS paid_vouchers, coalesce(sum(total_amount), 0)::DECIMAL(25,2) AS true_revenue,
       sum(appearances)::BIGINT AS fact_rows,
       coalesce(sum(total_amount * appearances), 0)::DECIMAL(38,2) AS fact_revenue
FROM paid
GROUP BY service_id
