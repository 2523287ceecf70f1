-- The priority list labelled by the two cases.
-- uses: priority_list, doctors_at_purchased, doctors_at_other
SELECT
    *,
    CASE
        WHEN has_case1 AND has_case2 THEN 'Pattern Sα-3'
        WHEN has_case1 THEN 'Pattern Sα-1'
        WHEN has_case2 THEN 'Pattern Sα-2'
        ELSE 'Pattern 0'
    END AS pattern
FROM (
    SELECT
        rep_id,
        hospital_id,
        reason,
        EXISTS (FROM doctors_at_purchased d WHERE d.hospital_id = p.hospital_id) AS has_case1,
        EXISTS (FROM doctors_at_other d WHERE d.rep_id = p.rep_id) AS has_case2
    FROM priority_list p
)
