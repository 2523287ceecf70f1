-- Runs of a rep's chats without a pause of more than 30 minutes.
-- uses: clean_rep_chats
WITH paused AS (
    SELECT
        *,
        updated_at > lag(updated_at) OVER (PARTITION BY rep_id ORDER BY updated_at)
            + INTERVAL 30 MINUTE AS follows_break
    FROM clean_rep_chats
    WHERE rep_id IS NOT NULL AND updated_at IS NOT NULL
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (follows_break) OVER (PARTITION BY rep_id ORDER BY updated_at) AS session_no
    FROM paused
)
SELECT
    rep_id,
    min(updated_at) AS started_at,
    max(updated_at) AS ended_at,
    count(*) AS chat_rows,
    count(*) FILTER (reader_id <> '') AS read_rows,
    coalesce(sum(unread), 0)::BIGINT AS unread_total
FROM numbered
GROUP BY rep_id, session_no
