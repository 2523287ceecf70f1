-- The best covered hospitals without a plan, for each paying rep.
-- uses: purchase_labels, covered_hospitals, hospital_directory
SELECT
    rep_id,
    coalesce(len(ids), 0) AS candidate_count,
    coalesce(array_to_string(names[1:3], ', '), '') AS suggested_names,
    coalesce(array_to_string(ids[1:3], ', '), '') AS suggested_ids
FROM (SELECT DISTINCT rep_id FROM purchase_labels WHERE rep_id IS NOT NULL)
LEFT JOIN (
    SELECT
        rep_id,
        list(hospital_name ORDER BY doctor_rows DESC, hospital_id) AS names,
        list(hospital_id ORDER BY doctor_rows DESC, hospital_id) AS ids
    FROM covered_hospitals
    JOIN hospital_directory USING (hospital_id)
    ANTI JOIN purchase_labels USING (rep_id, hospital_id)
    WHERE hospital_name IS NOT NULL
    GROUP BY rep_id
) USING (rep_id)
