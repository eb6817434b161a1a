SELECT 'arms_applications' AS table_name, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
       max(application_created_at)::DATE AS max_day
FROM arms_applications
UNION ALL SELECT 'arms_mirror', count(*), min(id), max(id), max(application_created_at)::DATE FROM arms_mirror
UNION ALL SELECT 'driving_licenses', count(*), min(id), max(id), max(updated_at)::DATE FROM driving_licenses
UNION ALL SELECT 'vehicle_applications', count(*), min(id), max(id), max(created_at)::DATE FROM vehicle_applications
UNION ALL SELECT 'hunting_applications', count(*), min(id), max(id), max(updated_at)::DATE FROM hunting_applications
UNION ALL SELECT 'application_histories', count(*), min(id), max(id), max(updated_at)::DATE FROM application_histories
UNION ALL SELECT 'vouchers', count(*), min(id), max(id), max(created_at)::DATE FROM vouchers
UNION ALL SELECT 'owners', count(*), min(id), max(id), max(created_at)::DATE FROM owners
