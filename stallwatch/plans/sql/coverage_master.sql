-- Assignments with their hospital's details.
-- uses: clean_assignments, clean_hospitals
SELECT rep_id, hospital_id, assigned_start_date, prefecture, assigned_pic_count
FROM clean_assignments
LEFT JOIN clean_hospitals USING (hospital_id)
