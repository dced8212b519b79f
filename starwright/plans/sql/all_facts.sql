-- uses: fact_content_creation_load, fact_subscription_snapshot_load, fact_subscription_first_seen_load
SELECT 'fact_content_creation' AS table_name, * FROM fact_content_creation_load
UNION ALL BY NAME
SELECT 'fact_subscription_snapshot' AS table_name, * FROM fact_subscription_snapshot_load
UNION ALL BY NAME
SELECT 'fact_subscription_first_seen' AS table_name, * FROM fact_subscription_first_seen_load
