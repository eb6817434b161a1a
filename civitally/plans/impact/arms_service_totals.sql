SELECT coalesce(application_type_title, 'Unknown') AS service, count(*) AS apps,
       coalesce(sum(cents), 0)::DECIMAL(25,2) AS revenue,
       count(*) FILTER (is_payment_done = 1) / count(*) AS paid_share, revenue::DOUBLE / count(*) AS mean_fee,
       count(*) / (SELECT count(*) FROM arms_applications) AS share
FROM (
    SELECT *, if(is_payment_done = 1 AND isfinite(total_amount), total_amount::DOUBLE, NULL)::DECIMAL(25,2) AS cents
    FROM arms_applications
)
GROUP BY 1
