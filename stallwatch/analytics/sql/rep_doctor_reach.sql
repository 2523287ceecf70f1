-- The doctors within each rep's reach, and those asked and met.
-- uses: clean_assignments, clean_doctors, clean_meetings
SELECT
    a.rep_id,
    count(DISTINCT a.hospital_id) AS hospital_count,
    count(DISTINCT d.doctor_id) AS reachable_doctors,
    count(DISTINCT m.doctor_id) AS asked_doctors,
    count(DISTINCT m.doctor_id) FILTER (status = 'FIXED') AS met_doctors
FROM (SELECT DISTINCT rep_id, hospital_id FROM clean_assignments WHERE rep_id IS NOT NULL) a
LEFT JOIN (SELECT DISTINCT doctor_id, hospital_id FROM clean_doctors) d USING (hospital_id)
LEFT JOIN (SELECT DISTINCT rep_id, doctor_id, status FROM clean_meetings WHERE origin = 'MR') m
    ON m.rep_id = a.rep_id AND m.doctor_id = d.doctor_id
GROUP BY a.rep_id
