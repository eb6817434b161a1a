SELECT district_name, license_type, status, count(*) AS total_licenses,
       coalesce(sum(licensing_fee), 0)::DECIMAL(25,2) AS total_fees_collected,
       coalesce(
           sign(sum(wait)) * ((200 * abs(sum(wait)) + count(wait)) // nullif(2 * count(wait), 0))::BIGINT * 0.01, 0
       )::DECIMAL(12,2) AS avg_processing_days,
       DATE '2026-09-01' AS report_date
FROM (SELECT *, issued_date - applied_date AS wait FROM driving_licenses)
GROUP BY district_name, license_type, status
