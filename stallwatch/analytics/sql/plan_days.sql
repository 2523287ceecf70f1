-- The first day of each plan and its end day, if it has one.
-- uses: clean_purchases
SELECT
    rep_id,
    purchased_at::DATE AS first_day,
    CASE WHEN NOT is_live THEN cancelled_at::DATE END AS end_day
FROM clean_purchases
WHERE purchased_at IS NOT NULL AND (is_live OR cancelled_at IS NOT NULL)
