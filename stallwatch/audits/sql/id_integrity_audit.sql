-- Missing, padded, unknown and ambiguous values of each id column.
WITH used (source_column, raw) AS (
    SELECT 'assignments.rep_id', rep_id FROM assignments
    UNION ALL SELECT 'assignments.hospital_id', hospital_id FROM assignments
    UNION ALL SELECT 'purchases.rep_id', rep_id FROM purchases
    UNION ALL SELECT 'purchases.hospital_id', hospital_id FROM purchases
    UNION ALL SELECT 'doctors.hospital_id', hospital_id FROM doctors
    UNION ALL SELECT 'meetings.rep_id', rep_id FROM meetings
    UNION ALL SELECT 'meetings.doctor_id', doctor_id FROM meetings
    UNION ALL SELECT 'doctor_chats.doctor_id', doctor_id FROM doctor_chats
    UNION ALL SELECT 'rep_chats.rep_id', rep_id FROM rep_chats
    UNION ALL SELECT 'contact_log.rep_id', rep_id FROM contact_log
),
known (kind, known_id, master_rows) AS (
    SELECT 'rep_id', clean_id(rep_id), count(*) FROM reps GROUP BY 2
    UNION ALL SELECT 'hospital_id', clean_id(hospital_id), count(*) FROM hospitals GROUP BY 2
    UNION ALL SELECT 'doctor_id', clean_id(doctor_id), count(*) FROM doctors GROUP BY 2
)
SELECT
    source_column,
    count(*) AS total_rows,
    count(*) - count(id) AS missing_rows,
    count(*) FILTER (id <> raw) AS padded_rows,
    count(id) FILTER (master_rows IS NULL) AS orphan_rows,
    count(DISTINCT id) FILTER (master_rows IS NULL) AS orphan_ids,
    count(*) FILTER (master_rows >= 2) AS ambiguous_rows
FROM (SELECT *, clean_id(raw) AS id FROM used)
LEFT JOIN known ON kind = split_part(source_column, '.', 2) AND known_id = id
GROUP BY source_column
