SELECT clean_id(rep_id) AS rep_id, clean_id(doctor_id) AS doctor_id, clean_id(status) AS status,
       read_time(requested_at) AS requested_at, read_time(changed_at) AS changed_at
FROM meeting_changes
