-- Answer rates by the days since the doctor's last chat.
-- uses: clean_meetings, clean_doctor_chats
SELECT
    date_trunc('month', requested_at)::DATE AS request_month,
    CASE
        WHEN updated_at IS NULL THEN 'never'
        WHEN requested_at::DATE - updated_at::DATE <= 7 THEN '0-7'
        WHEN requested_at::DATE - updated_at::DATE <= 30 THEN '8-30'
        WHEN requested_at::DATE - updated_at::DATE <= 90 THEN '31-90'
        ELSE '91+'
    END AS recency,
    count(*) AS requests,
    count(*) FILTER (status IN ('FIXED', 'CANCELED')) AS answered,
    answered / requests AS answer_rate
FROM clean_meetings m
ASOF LEFT JOIN clean_doctor_chats c ON c.doctor_id = m.doctor_id AND requested_at >= updated_at
WHERE origin = 'MR' AND m.doctor_id IS NOT NULL AND requested_at IS NOT NULL
GROUP BY request_month, recency
