-- The current registration of each rep.
-- uses: clean_reps
SELECT
    rep_id,
    user_name,
    job_name,
    office_id,
    office_name,
    min(source_file) OVER (PARTITION BY rep_id) AS first_file,
    source_file AS last_file
FROM clean_reps
WHERE rep_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY rep_id
    ORDER BY source_file DESC, office_id DESC NULLS LAST, office_name DESC NULLS LAST,
        job_name DESC NULLS LAST, user_name DESC NULLS LAST
) = 1
