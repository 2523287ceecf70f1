-- The three best named candidates of each listed rep.
-- uses: opportunity_pattern, named_candidates
SELECT
    rep_id,
    hospital_id,
    pattern,
    coalesce(array_to_string(names[1:3], ', '), '') AS suggested_names,
    coalesce(array_to_string(ids[1:3], ', '), '') AS suggested_ids
FROM opportunity_pattern
LEFT JOIN (
    SELECT
        rep_id,
        list(hospital_name ORDER BY doctor_rows DESC, hospital_id) AS names,
        list(hospital_id ORDER BY doctor_rows DESC, hospital_id) AS ids
    FROM named_candidates
    GROUP BY rep_id
) USING (rep_id)
