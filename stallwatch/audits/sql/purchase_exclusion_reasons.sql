-- The first rule that keeps each purchase off the list.
-- uses: stalled_reps, recent_contacts
SELECT
    rep_id,
    hospital_id,
    purchased_at,
    CASE
        WHEN NOT is_live THEN 'cancelled'
        WHEN rep_id IS NULL THEN 'no_rep'
        WHEN purchased_at IS NULL OR purchased_at NOT BETWEEN '2024-03-16' AND '2024-03-31'
            THEN 'not_recent'
        WHEN count(*) FILTER (is_live) OVER (PARTITION BY rep_id) > 1 THEN 'several_contracts'
        WHEN NOT EXISTS (FROM clean_reps r WHERE r.rep_id = p.rep_id) THEN 'unregistered'
        WHEN (
            SELECT count(DISTINCT a.hospital_id) FROM clean_assignments a WHERE a.rep_id = p.rep_id
        ) < 2 THEN 'too_few_hospitals'
        WHEN rep_id NOT IN (SELECT rep_id FROM stalled_reps) THEN 'not_stalled'
        WHEN rep_id IN (SELECT rep_id FROM recent_contacts) THEN 'recently_contacted'
        ELSE 'listed'
    END AS outcome
FROM clean_purchases p
