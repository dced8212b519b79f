-- uses: fact_subscription_snapshot_load
SELECT count(DISTINCT account_key) AS accounts_with_changes
FROM (
    FROM fact_subscription_snapshot_load
    QUALIFY subscription_key > min(subscription_key) OVER (PARTITION BY account_key)
)
