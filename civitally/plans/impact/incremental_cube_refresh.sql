WITH cells AS (
    SELECT strftime(application_created_at, '%Y-%m') AS ym,
           coalesce(district_id_applied_from_title, 'Unknown') AS district,
           application_type_title AS service, if(is_payment_done = 1, 'Paid', 'Pending') AS payment, side,
           CASE WHEN is_payment_done = 1 AND isfinite(total_amount) THEN total_amount::DOUBLE::DECIMAL(25,2) ELSE 0 END
               AS amount
    FROM (SELECT 1 AS side, * FROM arms_applications UNION ALL SELECT -1, * FROM arms_mirror)
)
SELECT ym, district, service, payment, count(*) FILTER (side = 1) AS apps,
       sum(if(side = 1, amount, 0))::DECIMAL(25,2) AS rev, sum(side)::BIGINT AS apps_change,
       sum(side * amount)::DECIMAL(25,2) AS rev_change
FROM cells
GROUP BY ALL
