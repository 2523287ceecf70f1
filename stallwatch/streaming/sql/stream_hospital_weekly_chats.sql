-- Doctor chats per hospital and week once all have arrived.
-- uses: clean_doctor_chats, clean_doctors
SELECT
    hospital_id,
    date_trunc('week', updated_at)::DATE AS week_start,
    count(*) AS chat_rows,
    max(updated_at) AS last_chat_at
FROM clean_doctor_chats
JOIN (
    SELECT doctor_id, first(hospital_id ORDER BY row_seq) AS hospital_id
    FROM clean_doctors
    GROUP BY doctor_id
) USING (doctor_id)
WHERE hospital_id IS NOT NULL AND updated_at IS NOT NULL
GROUP BY ALL
