-- uses: plan_starts
WITH held AS (
    SELECT
        month::DATE AS month_start,
        account_id,
        arg_max(subscription_id, start_date) FILTER (start_date < month) AS before,
        arg_max(subscription_id, start_date) AS after
    FROM generate_series(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS months (month)
    JOIN plan_starts ON start_date <= last_day(month)
    GROUP BY month, account_id
)
SELECT
    month_start,
    subscription_id,
    count(*) FILTER (before = subscription_id) AS opening,
    count(*) FILTER (before IS NULL) AS joined,
    count(*) FILTER (before <> subscription_id) AS moved_in,
    count(*) FILTER (after <> subscription_id) AS moved_out,
    count(*) FILTER (after = subscription_id) AS closing
FROM (SELECT *, unnest(list_distinct([before, after])) AS subscription_id FROM held)
WHERE subscription_id IS NOT NULL
GROUP BY month_start, subscription_id
