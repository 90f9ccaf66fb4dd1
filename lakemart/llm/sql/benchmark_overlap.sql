-- The words of each document that lie in a 13-word window of a benchmark item.
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), phrases AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 13) AS width,
        unnest([array_to_string(words[n:n + 12], ' ') FOR n IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
), places AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts JOIN (SELECT DISTINCT width FROM phrases) ON doc_id IS NOT NULL AND width <= len(words)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list(DISTINCT item ORDER BY item) AS items
    FROM (SELECT doc_id, item, unnest(range(place, place + width)) AS word FROM places JOIN phrases USING (phrase))
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    ifnull(hit, 0) AS n_hit,
    ifnull(len(items), 0) AS n_items,
    sha256(ifnull(array_to_string(items, ','), '')) AS items_sha256,
    ifnull(20 * hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
