-- Rows per status and origin, and which rules use them.
-- uses: clean_meetings
SELECT
    status,
    origin,
    count(*) AS row_count,
    coalesce(status = 'FIXED', false) AS used_for_doctors,
    coalesce(origin = 'MR' AND status IN ('NEW', 'FIXED', 'CANCELED'), false) AS used_for_reps
FROM clean_meetings
GROUP BY status, origin
