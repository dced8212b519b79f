-- uses: all_facts
WITH stored AS (
    FROM all_facts
    UNION ALL BY NAME SELECT 'dim_subscriptions' AS table_name, subscription_key FROM dim_subscriptions_load
    UNION ALL BY NAME SELECT 'dim_accounts' AS table_name, account_key FROM dim_accounts_load
    UNION ALL BY NAME SELECT 'dim_contents' AS table_name, content_key FROM dim_contents_load
    UNION ALL BY NAME SELECT 'dim_calendar' AS table_name
    FROM generate_series(DATE '2010-01-01', DATE '2030-12-31', INTERVAL 1 DAY)
)
SELECT
    table_name,
    load_order::INT AS load_order,
    count(stored.table_name) AS row_count,
    count(*) FILTER ('NA' IN (content_key, account_key, subscription_key)) AS default_rows
FROM unnest([
    'dim_subscriptions', 'dim_accounts', 'dim_contents', 'dim_calendar',
    'fact_content_creation', 'fact_subscription_snapshot', 'fact_subscription_first_seen'
]) WITH ORDINALITY AS tables (table_name, load_order)
LEFT JOIN stored USING (table_name)
GROUP BY ALL
