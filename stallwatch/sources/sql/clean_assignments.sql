-- Assignments with trimmed ids.
SELECT * REPLACE (clean_id(rep_id) AS rep_id, clean_id(hospital_id) AS hospital_id)
FROM assignments
