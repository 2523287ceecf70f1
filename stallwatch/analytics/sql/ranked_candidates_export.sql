-- Covered hospitals with doctors, in one total order.
-- uses: covered_hospitals, hospital_directory
SELECT
    row_number() OVER (ORDER BY rep_id, doctor_rows DESC, hospital_id) AS export_no,
    rep_id,
    hospital_id,
    doctor_rows,
    (row_number() OVER own)::INTEGER AS rep_rank
FROM covered_hospitals
JOIN hospital_directory USING (hospital_id)
WINDOW own AS (PARTITION BY rep_id ORDER BY doctor_rows DESC, hospital_id)
