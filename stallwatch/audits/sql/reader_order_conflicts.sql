-- Quiet reps whose newest chat contradicts the last reader in export order.
-- uses: rep_chat_summary
SELECT rep_id, last_chat_at, s.reader_id, if(was_read, 'false_alarm', 'missed_stall') AS conflict
FROM rep_chat_summary s
JOIN (
    SELECT rep_id, updated_at AS last_chat_at, bool_or(coalesce(reader_id, '') <> '') AS was_read
    FROM clean_rep_chats
    GROUP BY ALL
) USING (rep_id, last_chat_at)
WHERE last_chat_at < '2024-03-27' AND was_read <> (coalesce(s.reader_id, '') <> '')
