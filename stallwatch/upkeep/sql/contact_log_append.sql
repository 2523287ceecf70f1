-- The contact log with today's listed reps added.
-- uses: suggested_hospitals
SELECT * FROM contact_log
UNION ALL
SELECT DISTINCT rep_id, '2024-03-31 22:37:00', hospital_id, pattern, suggested_ids
FROM suggested_hospitals
