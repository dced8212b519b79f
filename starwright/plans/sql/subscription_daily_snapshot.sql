-- uses: plan_starts, dim_accounts_load, dim_subscriptions_load
WITH held AS (
    SELECT account_id, day, arg_max(subscription_id, start_date) AS subscription_id
    FROM plan_starts
    JOIN generate_series(DATE '2024-12-31', DATE '2025-01-07', INTERVAL 1 DAY) AS days (day) ON start_date <= day
    GROUP BY ALL
)
SELECT
    account_id,
    strftime(day, '%Y%m%d')::INT AS date_key,
    subscription_id,
    coalesce((
        SELECT account_key FROM dim_accounts_load AS version
        WHERE version.account_id = held.account_id AND valid_from <= day AND day <= valid_to
    ), 'NA') AS account_key,
    coalesce((
        SELECT subscription_key FROM dim_subscriptions_load AS plan
        WHERE plan.subscription_id = held.subscription_id AND subscription_key <> 'NA'
    ), 'NA') AS subscription_key
FROM held
