WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM split),
runs AS (
    SELECT doc_id, place,
           line || chr(10) || lead(line) OVER onward || chr(10) || lead(line, 2) OVER onward AS run
    FROM numbered
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)),
later AS (
    SELECT doc_id, place FROM runs
    WHERE regexp_matches(run, '[^\x20\x09-\x0D]')
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 3)) AS place FROM later),
islands AS (
    SELECT doc_id, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS island
    FROM removed),
losses AS (
    SELECT doc_id, count(*) AS n_removed, count(DISTINCT island) AS n_spans
    FROM islands GROUP BY doc_id),
kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY place) AS text
    FROM numbered ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, CASE WHEN lines IS NOT NULL THEN coalesce(text, '') END AS text,
       coalesce(len(lines), 0) AS n_lines, coalesce(n_removed, 0) AS n_removed,
       coalesce(n_spans, 0) AS n_spans
FROM split LEFT JOIN kept USING (doc_id) LEFT JOIN losses USING (doc_id)
