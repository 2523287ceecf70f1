-- The Kaplan-Meier curve of plans, at hospitals with and without doctors.
-- uses: clean_purchases, clean_doctors
WITH lives AS (
    SELECT
        EXISTS (FROM clean_doctors d WHERE d.hospital_id = p.hospital_id) AS has_doctors,
        NOT is_live AND cancelled_at < '2024-04-01' AS has_ended,
        if(has_ended, cancelled_at::DATE, DATE '2024-03-31') AS last_day,
        greatest(last_day - purchased_at::DATE, 0) AS days
    FROM clean_purchases p
    WHERE purchased_at < '2024-04-01' AND (is_live OR cancelled_at IS NOT NULL)
),
steps AS (
    SELECT
        has_doctors,
        days::INTEGER AS age_days,
        (
            SELECT count(*) FROM lives o WHERE o.has_doctors = l.has_doctors AND o.days >= l.days
        ) AS at_risk,
        count(*) AS cancelled
    FROM lives l
    WHERE has_ended
    GROUP BY has_doctors, days
)
SELECT
    *,
    product(1 - cancelled / at_risk) OVER (PARTITION BY has_doctors ORDER BY age_days) AS survival
FROM steps
