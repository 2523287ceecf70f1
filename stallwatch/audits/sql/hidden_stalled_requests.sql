-- Reps with both a stalled and a fresh open request.
-- uses: clean_meetings
SELECT
    rep_id,
    count(*) FILTER (requested_at < '2024-03-27') AS stalled_requests,
    count(DISTINCT doctor_id) FILTER (requested_at < '2024-03-27') AS stalled_doctors,
    (DATE '2024-03-31' - min(requested_at)::DATE)::INTEGER AS oldest_age_days,
    max(requested_at) AS newest_request_at
FROM clean_meetings
WHERE origin = 'MR' AND status = 'NEW' AND rep_id IS NOT NULL
GROUP BY rep_id
HAVING min(requested_at) < '2024-03-27' AND max(requested_at) >= '2024-03-27'
