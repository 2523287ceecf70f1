-- Answer rates by the rep's tie to the doctor's hospitals.
-- uses: clean_meetings, clean_doctors, clean_purchases, covered_hospitals
WITH works AS (SELECT DISTINCT doctor_id, hospital_id FROM clean_doctors)
SELECT
    request_month,
    category,
    count(*) AS requests,
    count(*) FILTER (status IN ('FIXED', 'CANCELED')) AS answered,
    answered / requests AS answer_rate
FROM (
    SELECT
        date_trunc('month', requested_at)::DATE AS request_month,
        status,
        CASE
            WHEN EXISTS (
                FROM clean_purchases p
                JOIN works d USING (hospital_id)
                WHERE p.rep_id = m.rep_id
                    AND d.doctor_id = m.doctor_id
                    AND purchased_at <= requested_at
                    AND (is_live OR cancelled_at > requested_at)
            ) THEN 'plan'
            WHEN EXISTS (
                FROM covered_hospitals a
                JOIN works d USING (hospital_id)
                WHERE a.rep_id = m.rep_id AND d.doctor_id = m.doctor_id
            ) THEN 'assigned'
            ELSE 'outside'
        END AS category
    FROM clean_meetings m
    WHERE origin = 'MR' AND requested_at IS NOT NULL
)
GROUP BY request_month, category
