-- Hospitals with trimmed ids.
SELECT * REPLACE (clean_id(hospital_id) AS hospital_id) FROM hospitals
