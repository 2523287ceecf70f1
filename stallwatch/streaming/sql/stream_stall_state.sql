-- Every rep's stall status once all chats and requests have arrived.
-- uses: rep_chat_summary, rep_meeting_counts
SELECT
    rep_id,
    last_chat_at,
    reader_id,
    last_request_at,
    nullif(concat_ws(
        '・',
        CASE WHEN last_chat_at < '2024-03-27' AND coalesce(reader_id, '') = '' THEN 'メッセージ' END,
        CASE WHEN last_request_at < '2024-03-27' THEN '面会' END
    ), '') AS reason
FROM rep_chat_summary
FULL JOIN (FROM rep_meeting_counts WHERE new_count > 0) USING (rep_id)
