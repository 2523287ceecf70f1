-- All pairs of reps whose hospitals overlap by at least three fifths.
-- uses: covered_hospitals
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY rep_id) AS hospitals
    FROM covered_hospitals
    QUALIFY hospitals >= 4
)
SELECT
    a.rep_id AS rep_a,
    b.rep_id AS rep_b,
    count(*) AS shared_hospitals,
    count(*) / (a.hospitals + b.hospitals - count(*)) AS jaccard
FROM sized a
JOIN sized b ON a.hospital_id = b.hospital_id AND a.rep_id < b.rep_id
GROUP BY a.rep_id, b.rep_id, a.hospitals, b.hospitals
HAVING 5 * count(*) >= 3 * (a.hospitals + b.hospitals - count(*))
