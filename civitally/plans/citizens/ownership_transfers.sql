WITH entries AS (
    SELECT id, vehicle_id, created_at, regexp_replace(cnic, '[^0-9]', '', 'g') AS citizen
    FROM owners
    WHERE vehicle_id IS NOT NULL AND created_at IS NOT NULL AND is_current IS DISTINCT FROM 2
      AND length(citizen) = 13 AND citizen <> '0000000000000'
), holdings AS (
    SELECT * FROM entries
    QUALIFY citizen IS DISTINCT FROM lag(citizen) OVER (PARTITION BY vehicle_id ORDER BY created_at, id)
)
SELECT id AS owner_row_id, vehicle_id, lag(citizen) OVER register AS seller, citizen AS buyer,
       created_at AS transferred_at, (created_at::DATE - (lag(created_at) OVER register)::DATE)::INT AS days_held
FROM holdings
WINDOW register AS (PARTITION BY vehicle_id ORDER BY created_at, id)
QUALIFY seller IS NOT NULL
