-- All doctors at the listed reps' other hospitals.
-- uses: coverage_master, priority_list, clean_doctors, hospital_directory
SELECT c.*, d.doctor_id, h.hospital_name
FROM coverage_master c
JOIN clean_doctors d USING (hospital_id)
JOIN hospital_directory h USING (hospital_id)
WHERE c.rep_id IN (SELECT rep_id FROM priority_list)
    AND NOT EXISTS (
        SELECT 1 FROM priority_list p WHERE p.rep_id = c.rep_id AND p.hospital_id = c.hospital_id
    )
