-- uses: all_facts
WITH facts AS (SELECT account_id, all_facts.* FROM all_facts JOIN dim_accounts_load USING (account_key)),
accounts AS (
    SELECT account_id, max(account_name) FILTER (is_current) AS account_name, count(*) AS versions
    FROM dim_accounts_load
    WHERE account_key <> 'NA'
    GROUP BY account_id
)
SELECT
    accounts.*,
    count(*) FILTER (table_name = 'fact_content_creation') AS creations,
    max(date_key) FILTER (table_name = 'fact_content_creation') AS last_creation_key,
    min(date_key) FILTER (table_name = 'fact_subscription_first_seen') AS first_plan_key,
    count(DISTINCT nullif(subscription_key, 'NA')) FILTER (table_name = 'fact_subscription_snapshot') AS snapshot_plans
FROM accounts LEFT JOIN facts USING (account_id)
GROUP BY ALL
