-- The published priority report: the list with pattern and suggestions, as text.
-- uses: priority_list, suggested_hospitals
SELECT coalesce(COLUMNS(*)::VARCHAR, '')
FROM (
    SELECT *
    FROM priority_list
    JOIN (SELECT DISTINCT * EXCLUDE (hospital_id) FROM suggested_hospitals) USING (rep_id)
)
