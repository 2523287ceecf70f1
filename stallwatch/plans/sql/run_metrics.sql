-- The counts of a run.
-- uses: doctors_at_purchased, doctors_at_other
SELECT 'rep_master' AS metric, count(*) AS metric_value FROM rep_master
UNION ALL SELECT 'coverage_master', count(*) FROM coverage_master
UNION ALL SELECT 'purchase_labels', count(*) FROM purchase_labels
UNION ALL SELECT 'new_buyer_cohort', count(*) FROM new_buyer_cohort
UNION ALL SELECT 'stalled_reps', count(*) FROM stalled_reps
UNION ALL SELECT 'recent_contacts', count(*) FROM recent_contacts
UNION ALL SELECT 'priority_list', count(*) FROM priority_list
UNION ALL SELECT 'active_doctors', count(*) FROM active_doctors
UNION ALL SELECT 'doctors_at_purchased', count(*) FROM doctors_at_purchased
UNION ALL SELECT 'doctors_at_other', count(*) FROM doctors_at_other
UNION ALL SELECT 'chat_rule', count(*) FROM stalled_reps WHERE contains(reason, 'メッセージ')
UNION ALL SELECT 'meeting_rule', count(*) FROM stalled_reps WHERE contains(reason, '面会')
UNION ALL SELECT 'suppressed_rows', count(*) FROM stalled_reps JOIN recent_contacts USING (rep_id)
UNION ALL SELECT 'case1_hospitals', count(DISTINCT hospital_id) FROM doctors_at_purchased
UNION ALL SELECT 'case2_reps', count(DISTINCT rep_id) FROM doctors_at_other
UNION ALL SELECT 'case2_hospitals', count(DISTINCT hospital_id) FROM doctors_at_other
