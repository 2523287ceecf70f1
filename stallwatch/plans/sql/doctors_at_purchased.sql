-- Active doctors at the listed reps' purchased hospitals.
-- uses: active_doctors, priority_list
SELECT * FROM active_doctors SEMI JOIN priority_list USING (hospital_id)
