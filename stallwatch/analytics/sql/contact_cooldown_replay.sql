-- Contact days under a strictly enforced waiting time.
-- uses: clean_contacts
WITH RECURSIVE days AS (
    SELECT DISTINCT rep_id, sent_at::DATE AS sent_day
    FROM clean_contacts
    WHERE rep_id IS NOT NULL AND sent_at IS NOT NULL
),
anchors AS (
    SELECT rep_id, min(sent_day) AS anchor FROM days GROUP BY rep_id
    UNION ALL
    SELECT rep_id, min(sent_day)
    FROM anchors
    JOIN days USING (rep_id)
    WHERE sent_day - anchor >= 31
    GROUP BY rep_id
)
SELECT rep_id, sent_day, max(anchor) = sent_day AS allowed, max(anchor) AS anchor_day
FROM days
JOIN anchors USING (rep_id)
WHERE anchor <= sent_day
GROUP BY rep_id, sent_day
