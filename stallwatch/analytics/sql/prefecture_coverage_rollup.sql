-- Distinct people per hospital, per prefecture and overall.
-- uses: clean_hospitals, clean_assignments, purchase_labels, clean_doctors
SELECT
    CASE grouping(prefecture, hospital_id)
        WHEN 0 THEN 'hospital'
        WHEN 1 THEN 'prefecture'
        ELSE 'total'
    END AS area_level,
    prefecture,
    hospital_id,
    count(DISTINCT hospital_id) AS hospital_count,
    count(DISTINCT rep_id) AS rep_count,
    count(DISTINCT payer_id) AS paying_reps,
    count(DISTINCT doctor_id) AS doctor_count
FROM (
    SELECT hospital_id, coalesce(min(prefecture), 'unknown') AS prefecture
    FROM clean_hospitals
    WHERE hospital_id IS NOT NULL
    GROUP BY hospital_id
)
LEFT JOIN (
    SELECT hospital_id, rep_id FROM clean_assignments
    UNION ALL BY NAME SELECT hospital_id, rep_id AS payer_id FROM purchase_labels
    UNION ALL BY NAME SELECT hospital_id, doctor_id FROM clean_doctors
) USING (hospital_id)
GROUP BY ROLLUP (prefecture, hospital_id)
