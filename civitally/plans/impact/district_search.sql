WITH totals AS (
    SELECT coalesce(district, 'Unknown') AS district, sum(apps)::BIGINT AS apps FROM office_tallies GROUP BY ALL
), ranked AS (
    SELECT *, (row_number() OVER (ORDER BY apps DESC, district))::INT AS position FROM totals
)
SELECT search_text, ranked.*, (row_number() OVER (PARTITION BY search_text ORDER BY position))::INT AS match_position
FROM ranked
JOIN unnest(['AR', '(n', '%', 'r t', '']) searches(search_text) ON contains(lower(district), lower(search_text))
