SELECT window_start, window_start + 49999 AS window_end, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       min(id) AS first_id, max(id) AS last_id
FROM (SELECT id, id - (id - min(id) OVER ()) % 50000 AS window_start FROM driving_licenses)
GROUP BY window_start
