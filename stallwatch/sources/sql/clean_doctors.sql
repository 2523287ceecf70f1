-- Doctors with trimmed ids and their access time read, without the outdated columns.
SELECT
    row_seq,
    clean_id(doctor_id) AS doctor_id,
    doctor_name,
    clean_id(hospital_id) AS hospital_id,
    hospital_name,
    read_time(last_access_at) AS last_access_at,
    specialty
FROM doctors
