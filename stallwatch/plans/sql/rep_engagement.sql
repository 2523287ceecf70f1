-- The cohort with its requests and chats.
-- uses: new_buyer_cohort, rep_meeting_counts, rep_chat_summary
SELECT
    c.*,
    last_request_at,
    coalesce(fixed_count, 0) AS fixed_count,
    coalesce(new_count, 0) AS new_count,
    unread_total,
    reader_id,
    last_chat_at
FROM new_buyer_cohort c
LEFT JOIN rep_meeting_counts USING (rep_id)
LEFT JOIN rep_chat_summary USING (rep_id)
