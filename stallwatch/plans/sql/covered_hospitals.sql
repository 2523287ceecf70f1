-- The distinct pairs of a rep and an assigned hospital.
-- uses: clean_assignments
SELECT DISTINCT rep_id, hospital_id
FROM clean_assignments
WHERE rep_id IS NOT NULL AND hospital_id IS NOT NULL
