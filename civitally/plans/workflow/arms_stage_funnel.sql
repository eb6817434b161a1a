WITH stages AS (
    SELECT coalesce(district_id_applied_from_title, 'Unknown') AS district, application_created_at AS created_at,
           unnest(['paid', 'assigned', 'approved', 'printed', 'dispatched', 'received']) AS stage,
           unnest([payment_paid_at, dc_assigned_datetime, dc_approved_datetime, print_completed_at,
                   print_dispatched_at, print_card_received_at]) AS reached_at
    FROM arms_applications
)
SELECT district, stage, count(reached_at) AS reached, count(reached_at) / count(*) AS share,
       count(*) FILTER (reached_at < created_at) AS out_of_order,
       avg((epoch_us(reached_at) - epoch_us(created_at)) / 3600000000) FILTER (reached_at >= created_at) AS mean_hours
FROM stages
GROUP BY ALL
