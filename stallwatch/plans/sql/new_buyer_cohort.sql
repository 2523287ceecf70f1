-- Eligible buyers of the last 15 days.
-- uses: eligible_buyers
SELECT rep_id, rep_name, hospital_id, purchased_at::DATE AS purchase_day, assigned_hospital_count
FROM eligible_buyers
WHERE purchased_at BETWEEN '2024-03-16' AND '2024-03-31'
