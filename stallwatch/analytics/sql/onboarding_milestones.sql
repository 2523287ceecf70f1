-- The first chat, read chat, request and fixed request within 15 days of each purchase day.
-- uses: clean_purchases, clean_rep_chats, clean_meetings
WITH starts AS (
    SELECT DISTINCT
        rep_id,
        purchased_at::DATE AS start_day,
        unnest(['chat_sent', 'chat_read', 'meeting_requested', 'meeting_fixed']) AS milestone
    FROM clean_purchases
    WHERE rep_id IS NOT NULL AND purchased_at < '2024-03-17'
),
steps (rep_id, milestone, day) AS (
    SELECT rep_id, 'chat_sent', updated_at::DATE FROM clean_rep_chats
    UNION
    SELECT rep_id, 'chat_read', updated_at::DATE FROM clean_rep_chats WHERE reader_id <> ''
    UNION
    SELECT rep_id, 'meeting_requested', requested_at::DATE FROM clean_meetings WHERE origin = 'MR'
    UNION
    SELECT rep_id, 'meeting_fixed', requested_at::DATE
    FROM clean_meetings
    WHERE origin = 'MR' AND status = 'FIXED'
)
SELECT
    date_trunc('month', start_day)::DATE AS purchase_month,
    milestone,
    count(*) AS starts,
    count(waited) AS reached,
    avg(waited) AS mean_days
FROM (
    SELECT starts.*, min(day - start_day) FILTER (day - start_day BETWEEN 0 AND 15) AS waited
    FROM starts
    LEFT JOIN steps USING (rep_id, milestone)
    GROUP BY ALL
)
GROUP BY ALL
