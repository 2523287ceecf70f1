-- The published suggestion next to one that is ranked by active doctors.
-- uses: suggested_hospitals, named_candidates, active_doctors
SELECT DISTINCT
    rep_id,
    suggested_ids AS published_ids,
    coalesce(ids, '') AS active_ids,
    suggested_ids <> coalesce(ids, '') AS differs
FROM suggested_hospitals
LEFT JOIN (
    SELECT
        rep_id,
        array_to_string(list(hospital_id ORDER BY active DESC, hospital_id)[1:3], ', ') AS ids
    FROM named_candidates
    JOIN (
        SELECT hospital_id, count(DISTINCT doctor_id) AS active FROM active_doctors GROUP BY ALL
    ) USING (hospital_id)
    GROUP BY rep_id
) USING (rep_id)
