WITH modes AS (
    SELECT source_db, strftime(payment_date, '%Y-%m') AS ym,
           coalesce(nullif(lower(payment_mode), ''), 'unknown') AS payment_mode, count(*) AS paid_vouchers,
           coalesce(sum(total_amount), 0)::DECIMAL(25,2) AS revenue
    FROM vouchers WHERE payment_date IS NOT NULL AND lower(voucher_payment_status) = 'paid' GROUP BY ALL
)
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY source_db, ym), 0)::DOUBLE AS share FROM modes
