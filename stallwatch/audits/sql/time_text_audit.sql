-- Missing, unreadable and future values of each time column.
SELECT
    source_column,
    count(*) - count(spelled) AS null_rows,
    count(spelled) - count(parsed) AS unreadable_rows,
    count(parsed) AS readable_rows,
    count(*) FILTER (parsed >= '2024-04-01') AS future_rows,
    min(parsed) AS earliest,
    max(parsed) AS latest
FROM (
    SELECT 'purchases.purchased_at', purchased_at, read_time(purchased_at) FROM purchases
    UNION ALL
    SELECT 'doctors.last_access_at', last_access_at, read_time(last_access_at) FROM doctors
    UNION ALL
    SELECT 'meetings.requested_at', requested_at, read_time(requested_at) FROM meetings
    UNION ALL
    SELECT 'doctor_chats.updated_at', updated_at, read_time(updated_at) FROM doctor_chats
    UNION ALL
    SELECT 'rep_chats.updated_at', updated_at, read_time(updated_at) FROM rep_chats
    UNION ALL
    SELECT 'contact_log.sent_at', sent_at, read_log_time(sent_at) FROM contact_log
) times (source_column, spelled, parsed)
GROUP BY source_column
