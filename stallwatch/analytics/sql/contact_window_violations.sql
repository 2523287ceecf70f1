-- Contacts at most 30 days after the rep's previous one.
-- uses: clean_contacts
SELECT *, (sent_at::DATE - previous_sent_at::DATE)::INTEGER AS gap_days
FROM (
    SELECT *, lag(sent_at) OVER (PARTITION BY rep_id ORDER BY sent_at) AS previous_sent_at
    FROM (SELECT DISTINCT rep_id, sent_at FROM clean_contacts)
    WHERE rep_id IS NOT NULL AND sent_at IS NOT NULL
)
WHERE gap_days <= 30
