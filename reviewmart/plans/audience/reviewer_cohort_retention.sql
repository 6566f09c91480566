WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY first_month) AS cohort_size
    FROM (
        SELECT reviewerid, date_trunc('month', min(date_value))::DATE AS first_month
        FROM stored_facts GROUP BY reviewerid
    )
)
SELECT strftime(first_month, '%Y-%m') AS cohort_month,
    date_diff('month', first_month, date_value)::INT AS months_since,
    count(DISTINCT reviewerid) AS active_reviewers, cohort_size, active_reviewers / cohort_size AS retention
FROM stored_facts JOIN cohorts USING (reviewerid)
GROUP BY cohort_month, months_since, cohort_size
