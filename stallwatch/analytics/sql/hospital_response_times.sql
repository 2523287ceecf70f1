-- uses: own_requests, clean_changes, clean_doctors
WITH answers AS (
    SELECT rep_id, doctor_id, requested_at, min(changed_at) AS answered_at
    FROM clean_changes
    WHERE status IN ('FIXED', 'CANCELED') AND changed_at >= requested_at AND changed_at < '2024-04-01'
    GROUP BY ALL),
homes AS (SELECT doctor_id, first(hospital_id ORDER BY row_seq) AS hospital_id FROM clean_doctors GROUP BY 1),
waits AS (
    SELECT hospital_id, date_diff('second', requested_at, answered_at) AS wait,
           answered_at::DATE - requested_at::DATE AS days
    FROM own_requests JOIN homes USING (doctor_id)
    LEFT JOIN answers USING (rep_id, doctor_id, requested_at)
    WHERE requested_at < '2024-03-27' AND hospital_id IS NOT NULL)
SELECT hospital_id, count(*) AS requests, count(wait) AS answered,
       count(*) FILTER (days <= 5) AS answered_in_time,
       list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_seconds,
       list(wait ORDER BY wait NULLS LAST)[(9 * count(wait) + 9) // 10] AS p90_seconds
FROM waits GROUP BY hospital_id
