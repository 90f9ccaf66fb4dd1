-- Each document without the lines that ten or more documents have.
WITH keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM (
        SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
        FROM (SELECT doc_id, string_split(ifnull(text, ''), chr(10)) AS lines FROM documents)
    )
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (dropped) AS n_dropped,
    sha256(ifnull(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM (SELECT *, line_key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS dropped FROM keyed)
GROUP BY doc_id
