-- Hospitals that have test accounts among their doctors.
-- uses: clean_doctors, clean_assignments
SELECT
    hospital_id,
    count(*) AS doctor_rows,
    count(*) FILTER (is_place) AS test_place_rows,
    count(*) FILTER (is_user) AS test_user_rows,
    count(*) FILTER (NOT is_place AND NOT is_user) AS real_rows,
    (
        SELECT count(DISTINCT rep_id) FROM clean_assignments a WHERE a.hospital_id = d.hospital_id
    ) AS assigned_reps
FROM (
    SELECT
        hospital_id,
        regexp_matches(coalesce(hospital_name, ''), 'In\.HOUSE|テスト') AS is_place,
        regexp_matches(coalesce(doctor_name, ''), '[Tt][Ee][Ss][Tt]') AS is_user
    FROM clean_doctors
    WHERE hospital_id IS NOT NULL
) d
GROUP BY hospital_id
HAVING bool_or(is_place OR is_user)
