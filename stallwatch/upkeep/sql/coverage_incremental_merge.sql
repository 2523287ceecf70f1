-- Coverage rebuilt from all files, with what the newest one did to each pair.
-- uses: clean_assignments
SELECT
    rep_id,
    hospital_id,
    min(read_time(assigned_start_date))::DATE AS first_start_day,
    max(source_file) AS last_file,
    CASE
        WHEN bool_and(is_newest) THEN 'inserted'
        WHEN bool_or(is_newest) THEN 'matched'
        ELSE 'kept'
    END AS merge_action
FROM (SELECT *, source_file = max(source_file) OVER () AS is_newest FROM clean_assignments)
WHERE rep_id IS NOT NULL AND hospital_id IS NOT NULL
GROUP BY rep_id, hospital_id
