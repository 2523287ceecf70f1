-- Requests in the two weeks before and after each contact.
-- uses: clean_contacts, clean_meetings
WITH contacts AS (
    SELECT DISTINCT
        rep_id,
        sent_at::DATE AS sent_day,
        coalesce(clean_id(sent_label), 'unknown') AS label
    FROM clean_contacts
    WHERE rep_id IS NOT NULL AND sent_at < '2024-03-18'
),
judged AS (
    SELECT
        c.*,
        count(*) FILTER (sent_day - requested_at::DATE BETWEEN 1 AND 14) > 0 AS was_active,
        count(*) FILTER (requested_at::DATE - sent_day BETWEEN 1 AND 14) > 0 AS is_active
    FROM contacts c
    LEFT JOIN clean_meetings m ON m.rep_id = c.rep_id AND origin = 'MR'
    GROUP BY ALL
)
SELECT
    date_trunc('month', sent_day)::DATE AS sent_month,
    label AS sent_label,
    count(*) AS contacts,
    count(*) FILTER (was_active) AS active_before,
    count(*) FILTER (is_active) AS active_after,
    count(*) FILTER (is_active AND NOT was_active) AS revived,
    avg(is_active::INTEGER) AS after_rate
FROM judged
GROUP BY ALL
