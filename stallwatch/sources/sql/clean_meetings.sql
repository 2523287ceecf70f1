-- Meeting requests with trimmed ids and codes, and their time read.
SELECT
    clean_id(doctor_id) AS doctor_id,
    clean_id(rep_id) AS rep_id,
    clean_id(status) AS status,
    clean_id(origin) AS origin,
    read_time(requested_at) AS requested_at
FROM meetings
