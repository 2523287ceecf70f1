-- The list on each day of March, from the activity known by that day.
-- uses: eligible_buyers, clean_rep_chats, clean_meetings, clean_contacts
WITH cohorts AS (
    SELECT DISTINCT day::DATE AS run_date, rep_id, hospital_id
    FROM eligible_buyers
    JOIN generate_series(DATE '2024-03-01', DATE '2024-03-31', INTERVAL 1 DAY) days (day)
        ON purchased_at BETWEEN day - INTERVAL 15 DAY AND day
),
chats AS (
    SELECT run_date, rep_id, 'メッセージ' AS label
    FROM cohorts
    JOIN clean_rep_chats USING (rep_id)
    WHERE updated_at IS NULL OR updated_at::DATE <= run_date
    GROUP BY run_date, rep_id
    HAVING run_date - max(updated_at)::DATE >= 5
        AND coalesce(arg_max(reader_id, row_seq) FILTER (reader_id IS NOT NULL), '') = ''
),
requests AS (
    SELECT run_date, rep_id, '面会' AS label
    FROM cohorts
    JOIN clean_meetings USING (rep_id)
    WHERE origin = 'MR' AND status = 'NEW' AND requested_at::DATE <= run_date
    GROUP BY run_date, rep_id
    HAVING run_date - max(requested_at)::DATE >= 5
)
SELECT b.*, concat_ws('・', chats.label, requests.label) AS reason
FROM cohorts b
LEFT JOIN chats USING (run_date, rep_id)
LEFT JOIN requests USING (run_date, rep_id)
WHERE reason <> ''
    AND NOT EXISTS (
        FROM clean_contacts c
        WHERE c.rep_id = b.rep_id AND b.run_date - sent_at::DATE BETWEEN 0 AND 30
    )
