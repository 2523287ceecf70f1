-- Each hospital's names and doctors.
-- uses: clean_doctors
SELECT
    hospital_id,
    first(hospital_name ORDER BY row_seq) AS hospital_name,
    first(hospital_name ORDER BY row_seq) FILTER (hospital_name IS NOT NULL) AS first_known_name,
    count(DISTINCT hospital_name) AS name_variants,
    count(*) AS doctor_rows,
    count(DISTINCT doctor_id) AS doctor_count
FROM clean_doctors
WHERE hospital_id IS NOT NULL
GROUP BY hospital_id
