-- The day from which each rep may be contacted again.
-- uses: clean_contacts
SELECT
    rep_id,
    max(sent_at)::DATE AS last_contact_day,
    last_contact_day + 31 AS eligible_from,
    eligible_from > '2024-03-31' AS suppressed
FROM clean_contacts
WHERE rep_id IS NOT NULL AND sent_at < '2024-04-01'
GROUP BY rep_id
