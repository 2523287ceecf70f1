-- Doctors' chats with trimmed ids and their time read.
SELECT clean_id(doctor_id) AS doctor_id, read_time(updated_at) AS updated_at FROM doctor_chats
