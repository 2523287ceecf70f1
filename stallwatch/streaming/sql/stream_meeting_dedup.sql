-- The distinct usable meeting requests.
-- uses: clean_meetings
SELECT DISTINCT *
FROM clean_meetings
WHERE doctor_id IS NOT NULL AND rep_id IS NOT NULL AND requested_at IS NOT NULL
