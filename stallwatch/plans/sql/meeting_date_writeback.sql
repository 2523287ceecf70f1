-- The doctor report with fresh meeting dates for the known doctors.
-- uses: doctor_enrichment
SELECT r.* REPLACE (coalesce(d.fresh, r.meeting_request_date) AS meeting_request_date)
FROM doctor_report r
LEFT JOIN (
    SELECT DISTINCT doctor_id, coalesce(last_meeting_at::VARCHAR, '') AS fresh
    FROM doctor_enrichment
) d ON d.doctor_id = clean_id(r.doctor_id)
