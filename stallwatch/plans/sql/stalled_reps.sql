-- New buyers who meet the chat rule or the meeting rule.
-- uses: rep_engagement
SELECT
    *,
    concat_ws(
        '・',
        CASE WHEN last_chat_at < '2024-03-27' AND coalesce(reader_id, '') = '' THEN 'メッセージ' END,
        CASE WHEN last_request_at < '2024-03-27' THEN '面会' END
    ) AS reason
FROM rep_engagement
WHERE reason <> ''
