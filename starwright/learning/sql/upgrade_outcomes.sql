-- uses: keyed_plan_lists
-- The scored accounts and what they did, without the model's score.
WITH held AS (
    SELECT
        account_id,
        arg_max(subscription_id, (start_date, subscription_id)) FILTER (start_date <= DATE '2024-09-30') AS plan,
        arg_max(subscription_id, (start_date, subscription_id)) FILTER (start_date <= DATE '2024-12-31') AS next_plan
    FROM accounts_subscription_historical
    WHERE subscription_id IS NOT NULL
    GROUP BY account_id
),
quotas AS (SELECT subscription_id, max_contents_per_month AS quota FROM keyed_plan_lists WHERE is_first)
SELECT account_id, plan AS subscription_id, coalesce(after.quota > before.quota, false) AS upgraded
FROM held
JOIN quotas AS before ON before.subscription_id = plan
LEFT JOIN quotas AS after ON after.subscription_id = next_plan
