-- The size of the list under 36 combinations of thresholds.
-- uses: eligible_buyers, rep_meeting_counts, rep_chat_summary, clean_contacts
WITH grid AS (
    SELECT *, unnest([14, 30, 60]) AS contact_days
    FROM (
        SELECT *, unnest([3, 5, 7, 10]) AS stall_days
        FROM (SELECT unnest([7, 15, 30]) AS purchase_days)
    )
),
judged AS (
    SELECT
        grid.*,
        rep_id,
        DATE '2024-03-31' - last_request_at::DATE >= stall_days
            OR DATE '2024-03-31' - last_chat_at::DATE >= stall_days
            AND coalesce(reader_id, '') = '' AS stalled,
        EXISTS (
            FROM clean_contacts c
            WHERE c.rep_id = b.rep_id
                AND DATE '2024-03-31' - sent_at::DATE BETWEEN 0 AND contact_days
        ) AS contacted
    FROM grid
    LEFT JOIN eligible_buyers b
        ON purchased_at BETWEEN DATE '2024-03-31' - purchase_days AND DATE '2024-03-31'
    LEFT JOIN rep_meeting_counts USING (rep_id)
    LEFT JOIN rep_chat_summary USING (rep_id)
)
SELECT
    purchase_days,
    stall_days,
    contact_days,
    count(DISTINCT rep_id) AS cohort_count,
    count(DISTINCT rep_id) FILTER (stalled) AS stalled_count,
    count(DISTINCT rep_id) FILTER (stalled AND NOT contacted) AS listed_count
FROM judged
GROUP BY ALL
