-- Registrations of assigned reps, with the number of hospitals.
-- uses: clean_reps, clean_assignments
SELECT r.* EXCLUDE (source_file), assigned_hospital_count
FROM clean_reps r
JOIN (
    SELECT rep_id, count(DISTINCT hospital_id) AS assigned_hospital_count
    FROM clean_assignments
    GROUP BY rep_id
) USING (rep_id)
