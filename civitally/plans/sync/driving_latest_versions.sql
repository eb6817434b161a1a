SELECT *, count(DISTINCT updated_at) OVER (PARTITION BY id) AS versions, count(*) OVER (PARTITION BY id) AS deliveries
FROM driving_licenses
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
