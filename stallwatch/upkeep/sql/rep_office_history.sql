-- Each rep's successive employers.
-- uses: clean_reps
WITH employers AS (
    SELECT rep_id, source_file, max(clean_id(office_id)) AS employer
    FROM clean_reps
    WHERE rep_id IS NOT NULL AND clean_id(office_id) IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT *
    FROM employers
    QUALIFY employer IS DISTINCT FROM lag(employer) OVER (PARTITION BY rep_id ORDER BY source_file)
)
SELECT
    rep_id,
    (row_number() OVER by_file)::INTEGER AS version_no,
    employer AS office_id,
    source_file AS from_file,
    lead(source_file) OVER by_file AS to_file,
    lead(source_file) OVER by_file IS NULL AS is_current
FROM changes
WINDOW by_file AS (PARTITION BY rep_id ORDER BY source_file)
