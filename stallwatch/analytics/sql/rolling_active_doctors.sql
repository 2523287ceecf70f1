-- Distinct engaged doctors per day and over the trailing 7 and 30 days.
-- uses: clean_doctor_chats, clean_meetings
WITH engaged AS (
    SELECT doctor_id, updated_at::DATE AS day FROM clean_doctor_chats WHERE doctor_id IS NOT NULL
    UNION
    SELECT doctor_id, requested_at::DATE
    FROM clean_meetings
    WHERE doctor_id IS NOT NULL AND status = 'FIXED'
)
SELECT
    calendar_day,
    count(DISTINCT doctor_id) FILTER (day = calendar_day) AS doctors_1d,
    count(DISTINCT doctor_id) FILTER (day >= calendar_day - 6) AS doctors_7d,
    count(DISTINCT doctor_id) AS doctors_30d
FROM (
    SELECT unnest(generate_series(min(day), DATE '2024-03-31', INTERVAL 1 DAY))::DATE FROM engaged
) calendar (calendar_day)
LEFT JOIN engaged ON day BETWEEN calendar_day - 29 AND calendar_day
GROUP BY calendar_day
