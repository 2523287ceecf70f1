-- Hospitals with active doctors but no live plan, and the reps who cover them.
-- uses: active_doctors, purchase_labels, covered_hospitals
SELECT
    hospital_id,
    active_doctors,
    count(rep_id) AS covering_reps,
    count(rep_id) FILTER (rep_id IN (SELECT rep_id FROM purchase_labels)) AS paying_elsewhere
FROM (
    SELECT hospital_id, count(DISTINCT doctor_id) AS active_doctors
    FROM active_doctors
    ANTI JOIN purchase_labels USING (hospital_id)
    WHERE hospital_id IS NOT NULL
    GROUP BY hospital_id
)
LEFT JOIN covered_hospitals USING (hospital_id)
GROUP BY hospital_id, active_doctors
