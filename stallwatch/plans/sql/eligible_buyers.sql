-- Per registration: the only live purchase of a rep who covers at least two hospitals.
-- uses: purchase_labels, rep_master
SELECT rep_id, rep_name, hospital_id, purchased_at, assigned_hospital_count
FROM purchase_labels
JOIN rep_master USING (rep_id)
WHERE number_of_contract = 1 AND assigned_hospital_count >= 2
