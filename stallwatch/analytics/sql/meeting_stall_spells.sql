-- uses: own_requests, clean_changes
WITH closings AS (
    SELECT rep_id, doctor_id, requested_at, min(changed_at)::DATE AS closed
    FROM clean_changes WHERE status IN ('FIXED', 'CANCELED', 'REJECTED', 'EXPIRED') GROUP BY ALL),
open_days AS (
    SELECT rep_id, requested_at::DATE AS opened, closed,
           opened + unnest(range(least(closed, DATE '2024-04-01') - opened))::INT AS day
    FROM own_requests LEFT JOIN closings USING (rep_id, doctor_id, requested_at)
    WHERE closed IS NOT NULL OR is_new),
stalled_days AS (
    SELECT rep_id, day, bool_and(coalesce(closed = day + 1, false)) AS clears,
           day - (row_number() OVER (PARTITION BY rep_id ORDER BY day))::INT AS spell
    FROM open_days GROUP BY rep_id, day HAVING day - max(opened) >= 5)
SELECT rep_id, min(day) AS first_day, max(day) AS last_day,
       CASE WHEN max(day) = DATE '2024-03-31' THEN 'ongoing'
            WHEN arg_max(clears, day) THEN 'cleared' ELSE 'hidden' END AS ended_by
FROM stalled_days GROUP BY rep_id, spell
