WITH spelled AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents),
parts AS (
    SELECT doc_id, origin, substr(digits, 2 * origin + 1, 2 * (200 + 49)) AS part
    FROM (SELECT *, unnest(range(0, strlen(digits) // 2, 200)) AS origin FROM spelled)),
windows AS (
    SELECT doc_id, origin + step AS place, substr(part, 2 * step + 1, 100) AS content
    FROM (SELECT *, unnest(range(least(200, strlen(part) // 2))) AS step FROM parts)),
judged AS (
    SELECT doc_id, place, left(content, 2) AS byte,
           strlen(content) = 100 AND min(doc_id) OVER (PARTITION BY content) < doc_id AS repeats
    FROM windows),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged),
runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM marked)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
           AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
