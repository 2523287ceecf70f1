-- Stalled reps who were not contacted lately.
-- uses: stalled_reps, recent_contacts
SELECT * EXCLUDE (assigned_hospital_count)
FROM stalled_reps
ANTI JOIN recent_contacts USING (rep_id)
