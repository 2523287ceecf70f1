-- uses: clean_meetings
SELECT rep_id, doctor_id, requested_at, count(*) FILTER (status = 'NEW') > 0 AS is_new
FROM clean_meetings
WHERE origin = 'MR' AND rep_id IS NOT NULL AND doctor_id IS NOT NULL AND requested_at IS NOT NULL
GROUP BY ALL
