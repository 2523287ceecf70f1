-- Each doctor's latest activity once all chats and requests have arrived.
-- uses: clean_doctor_chats, clean_meetings
SELECT *
FROM (SELECT doctor_id, max(updated_at) AS last_message_at FROM clean_doctor_chats GROUP BY ALL)
FULL JOIN (
    SELECT doctor_id, max(requested_at) AS last_meeting_at
    FROM clean_meetings
    WHERE status = 'FIXED'
    GROUP BY ALL
) USING (doctor_id)
WHERE doctor_id IS NOT NULL AND coalesce(last_message_at, last_meeting_at) IS NOT NULL
