-- The case 2 rows of each listed rep at each named hospital.
-- uses: doctors_at_other
SELECT rep_id, hospital_id, hospital_name, count(*) AS doctor_rows
FROM doctors_at_other
WHERE hospital_name IS NOT NULL
GROUP BY ALL
