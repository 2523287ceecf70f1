-- Plans of each purchase month that outlast each later month.
-- uses: plan_days
SELECT
    cohort_month,
    months_since,
    count(*) AS cohort_size,
    count(*) FILTER (
        end_day IS NULL OR end_day > last_day(cohort_month + to_months(months_since))
    ) AS retained,
    retained / cohort_size AS retention
FROM (
    SELECT
        date_trunc('month', first_day)::DATE AS cohort_month,
        unnest(range(date_diff('month', first_day, DATE '2024-03-31') + 1))::INTEGER months_since,
        end_day
    FROM plan_days
)
GROUP BY cohort_month, months_since
