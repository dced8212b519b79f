WITH RECURSIVE held AS (
    SELECT account_id, month, arg_max(subscription_id, (start_date, subscription_id)) AS plan
    FROM generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS months (month)
    JOIN accounts_subscription_historical ON start_date <= last_day(month)
    WHERE subscription_id IS NOT NULL
    GROUP BY ALL
),
observed AS (
    SELECT plan, next_plan, count(*) AS observations
    FROM (SELECT plan, lead(plan) OVER (PARTITION BY account_id ORDER BY month) AS next_plan FROM held)
    WHERE next_plan IS NOT NULL
    GROUP BY ALL
),
rates AS (
    SELECT plan, next_plan, observations / sum(observations) OVER (PARTITION BY plan) AS rate FROM observed
    UNION ALL
    SELECT DISTINCT plan, plan, if(plan IN (SELECT plan FROM observed), 0, 1) FROM held
),
projected (months_ahead, subscription_id, expected_accounts) AS (
    SELECT 0, plan, (count(*) FILTER (month = DATE '2024-12-01'))::DOUBLE FROM held GROUP BY plan
    UNION ALL
    SELECT months_ahead + 1, next_plan, sum(expected_accounts * rate)
    FROM projected JOIN rates ON subscription_id = plan
    WHERE months_ahead < 12
    GROUP BY months_ahead, next_plan
)
FROM projected
