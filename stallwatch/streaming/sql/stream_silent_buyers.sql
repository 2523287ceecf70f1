-- Purchases after which the rep requested no meeting for five days.
-- uses: clean_purchases, clean_meetings
SELECT DISTINCT rep_id, purchased_at, purchased_at + INTERVAL 120 HOUR AS deadline_at
FROM clean_purchases p
WHERE rep_id IS NOT NULL
    AND deadline_at <= '2024-03-31'
    AND NOT EXISTS (
        FROM clean_meetings m
        WHERE m.rep_id = p.rep_id
            AND origin = 'MR'
            AND requested_at BETWEEN purchased_at AND purchased_at + INTERVAL 120 HOUR
    )
