-- Registrations with trimmed rep ids.
SELECT * REPLACE (clean_id(rep_id) AS rep_id) FROM reps
