-- Live purchases, flagged if recent, with their rep's number of them.
-- uses: clean_purchases
SELECT
    rep_id,
    rep_name,
    hospital_id,
    purchased_at,
    coalesce(purchased_at BETWEEN '2024-02-29' AND '2024-03-31', false) AS is_first_purchase,
    CASE WHEN rep_id IS NOT NULL THEN count(*) OVER (PARTITION BY rep_id) END AS number_of_contract
FROM clean_purchases
WHERE is_live
