-- Doctors with their latest chat and latest fixed meeting request.
-- uses: clean_doctors, clean_doctor_chats, clean_meetings
SELECT
    d.*,
    (
        SELECT max(updated_at) FROM clean_doctor_chats c WHERE c.doctor_id = d.doctor_id
    ) AS last_message_at,
    (
        SELECT max(requested_at)
        FROM clean_meetings m
        WHERE m.doctor_id = d.doctor_id AND status = 'FIXED'
    ) AS last_meeting_at
FROM clean_doctors d
