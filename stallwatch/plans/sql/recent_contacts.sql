-- Reps contacted 0 to 30 days ago.
-- uses: clean_contacts
SELECT DISTINCT rep_id
FROM clean_contacts
WHERE rep_id IS NOT NULL AND sent_at::DATE BETWEEN '2024-03-01' AND '2024-03-31'
