-- Plans started and running on each day, and their reps.
-- uses: plan_days
SELECT
    calendar_day,
    count(*) FILTER (first_day = calendar_day) AS started,
    count(*) FILTER (end_day IS NULL OR end_day > calendar_day) AS running,
    count(DISTINCT rep_id) FILTER (end_day IS NULL OR end_day > calendar_day) AS paying_reps
FROM (
    SELECT unnest(generate_series(min(first_day), DATE '2024-03-31', INTERVAL 1 DAY))::DATE
    FROM plan_days
) calendar (calendar_day)
JOIN plan_days ON first_day <= calendar_day
GROUP BY calendar_day
