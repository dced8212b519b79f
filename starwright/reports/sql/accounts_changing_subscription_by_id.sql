-- uses: fact_subscription_snapshot_load
SELECT
    account_id,
    count(DISTINCT subscription_key) AS plans,
    count(DISTINCT account_key) AS versions,
    max(plans_of_version) > 1 AS within_one_version
FROM (
    SELECT *, count(DISTINCT subscription_key) OVER (PARTITION BY account_key) AS plans_of_version
    FROM fact_subscription_snapshot_load JOIN dim_accounts_load USING (account_key)
    WHERE account_key <> 'NA' AND subscription_key <> 'NA'
)
GROUP BY account_id
HAVING plans > 1
