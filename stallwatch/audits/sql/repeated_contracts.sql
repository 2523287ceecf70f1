-- Pairs of rep and hospital with several live purchases.
-- uses: clean_purchases
SELECT
    rep_id,
    hospital_id,
    rep_id || '_' || hospital_id AS contract_key,
    count(*) AS live_rows,
    count(DISTINCT purchased_at) AS distinct_times,
    min(purchased_at) AS first_purchased_at,
    max(purchased_at) AS last_purchased_at
FROM clean_purchases
WHERE is_live AND rep_id IS NOT NULL AND hospital_id IS NOT NULL
GROUP BY rep_id, hospital_id
HAVING count(*) >= 2
