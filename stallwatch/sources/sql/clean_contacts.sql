-- The contact log with trimmed rep ids and its time read.
SELECT * REPLACE (clean_id(rep_id) AS rep_id, read_log_time(sent_at) AS sent_at) FROM contact_log
