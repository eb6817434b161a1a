WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
positions AS (SELECT doc_id, bytes, unnest(range(1, octet_length(bytes) + 1)) AS place FROM texts),
windows AS (SELECT doc_id, place, bytes[place:place] AS byte, bytes[place:place + 49] AS string FROM positions),
judged AS (
    SELECT doc_id, place, byte,
        octet_length(string) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY string) AS repeats
    FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(hex(byte), '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
