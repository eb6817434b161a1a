SELECT source_db,
       CASE WHEN age > 365 THEN '366+' WHEN age > 90 THEN '91-365' WHEN age > 30 THEN '31-90'
            WHEN age IS NOT NULL THEN '0-30' ELSE 'unknown' END AS age_band,
       count(*) AS unpaid_vouchers, coalesce(sum(total_amount), 0)::DECIMAL(25,2) AS amount_due
FROM (SELECT *, DATE '2026-09-01' - created_at::DATE AS age FROM vouchers)
WHERE lower(voucher_payment_status) = 'unpaid'
GROUP BY ALL
