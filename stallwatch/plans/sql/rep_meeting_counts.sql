-- Each rep's own answered and open requests.
-- uses: clean_meetings
SELECT
    rep_id,
    count(*) FILTER (status <> 'NEW') AS fixed_count,
    count(*) FILTER (status = 'NEW') AS new_count,
    max(requested_at) FILTER (status = 'NEW') AS last_request_at
FROM clean_meetings
WHERE origin = 'MR' AND rep_id IS NOT NULL AND status IN ('NEW', 'FIXED', 'CANCELED')
GROUP BY rep_id
