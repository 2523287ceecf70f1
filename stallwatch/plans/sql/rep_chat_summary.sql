-- Each rep's chats in one row.
-- uses: clean_rep_chats
SELECT
    rep_id,
    count(*) AS chat_rows,
    coalesce(sum(unread), 0)::BIGINT AS unread_total,
    arg_max(reader_id, row_seq) FILTER (reader_id IS NOT NULL) AS reader_id,
    max(updated_at) AS last_chat_at
FROM clean_rep_chats
WHERE rep_id IS NOT NULL
GROUP BY rep_id
