WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents UNION ALL SELECT false, item_id, text FROM benchmark),
split AS (
    SELECT is_document, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
items AS (
    SELECT row_number() OVER () AS item, id, words, least(len(words), 13) AS size
    FROM split WHERE NOT is_document AND len(words) > 0),
windows AS (
    SELECT item, CAST(id AS VARCHAR) AS item_id, place AS item_place, words[place:place + size - 1] AS passage
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM items)),
passages AS (
    SELECT id, size, unnest(range(1, len(words) - size + 2)) AS place,
        unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS passage
    FROM split, (SELECT DISTINCT size FROM items) WHERE is_document),
hits AS (SELECT id, item_id, unnest(range(place, place + size)) AS word FROM passages JOIN windows USING (passage)),
aligned AS (
    SELECT id, item, size, place, place - item_place AS shift,
        place - row_number() OVER (PARTITION BY id, item, shift ORDER BY place) AS run
    FROM passages JOIN windows USING (passage)),
longest AS (
    SELECT id, count(*) + size - 1 AS longest_match, min(place) - 1 AS longest_match_at
    FROM aligned GROUP BY id, item, size, shift, run
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY longest_match DESC, longest_match_at) = 1),
totals AS (
    SELECT id, count(DISTINCT word) AS hit, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated,
    coalesce(longest_match, 0) AS longest_match, longest_match_at
FROM split LEFT JOIN totals USING (id) LEFT JOIN longest USING (id)
WHERE is_document
