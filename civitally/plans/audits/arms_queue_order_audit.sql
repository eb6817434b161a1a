WITH files AS (
    SELECT id, dc_user_id, dc_approved_datetime IS NULL AS is_waiting, dc_assigned_datetime AS assigned,
           coalesce(dc_approved_datetime, 'infinity') AS approved
    FROM arms_applications
    WHERE dc_user_id IS NOT NULL AND is_rejected IS DISTINCT FROM 1 AND approved >= assigned
)
SELECT a.id, dc_user_id, a.is_waiting,
       count(*) FILTER (a.assigned > b.assigned AND a.approved < b.approved) AS overtook,
       count(*) FILTER (b.assigned > a.assigned AND b.approved < a.approved) AS overtaken_by
FROM files a JOIN files b USING (dc_user_id)
GROUP BY ALL
