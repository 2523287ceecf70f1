-- Reps' chats with trimmed ids and their time read; a blank reader stays as empty text.
SELECT
    * REPLACE (
        clean_id(rep_id) AS rep_id,
        trimmed(reader_id) AS reader_id,
        read_time(updated_at) AS updated_at
    )
FROM rep_chats
