-- The first fixed request at the hospital from each purchase on.
-- uses: clean_purchases, clean_meetings, clean_doctors
SELECT *, (first_meeting_at::DATE - purchased_at::DATE)::INTEGER AS days_to_meeting
FROM (
    SELECT p.rep_id, p.hospital_id, purchased_at, min(requested_at) AS first_meeting_at
    FROM clean_purchases p
    LEFT JOIN (
        SELECT DISTINCT rep_id, hospital_id, requested_at
        FROM clean_meetings
        JOIN clean_doctors USING (doctor_id)
        WHERE origin = 'MR' AND status = 'FIXED'
    ) m ON m.rep_id = p.rep_id AND m.hospital_id = p.hospital_id AND requested_at >= purchased_at
    WHERE p.rep_id IS NOT NULL AND p.hospital_id IS NOT NULL AND purchased_at IS NOT NULL
    GROUP BY ALL
)
