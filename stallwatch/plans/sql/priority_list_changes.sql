-- The list compared with that of three days earlier.
-- uses: priority_list
WITH earlier AS (
    SELECT DISTINCT
        rep_id,
        concat_ws(
            '・',
            CASE WHEN last_chat_at < '2024-03-24' AND coalesce(reader_id, '') = '' THEN 'メッセージ' END,
            CASE WHEN last_request_at < '2024-03-24' THEN '面会' END
        ) AS old_reason
    FROM eligible_buyers b
    LEFT JOIN rep_meeting_counts USING (rep_id)
    LEFT JOIN rep_chat_summary USING (rep_id)
    WHERE purchased_at BETWEEN '2024-03-13' AND '2024-03-28'
        AND old_reason <> ''
        AND NOT EXISTS (
            FROM clean_contacts c
            WHERE c.rep_id = b.rep_id AND sent_at::DATE BETWEEN '2024-02-27' AND '2024-03-28'
        )
)
SELECT
    *,
    CASE
        WHEN old_reason IS NULL THEN 'entered'
        WHEN new_reason IS NULL THEN 'left'
        WHEN old_reason <> new_reason THEN 'reason_changed'
        ELSE 'unchanged'
    END AS change_kind
FROM earlier
FULL JOIN (SELECT DISTINCT rep_id, reason AS new_reason FROM priority_list) USING (rep_id)
