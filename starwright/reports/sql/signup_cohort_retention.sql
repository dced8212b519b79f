-- uses: account_rows, first_delivered_contents
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT account_id, date_trunc('month', min(created_at))::DATE AS cohort_month FROM account_rows GROUP BY ALL)
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month_start)::INT AS months_since,
    cohort_size,
    count(DISTINCT account_id) AS active_accounts,
    active_accounts / cohort_size AS retention
FROM cohorts JOIN first_delivered_contents USING (account_id)
WHERE month_start BETWEEN cohort_month AND DATE '2025-01-01'
GROUP BY cohort_month, month_start, cohort_size
