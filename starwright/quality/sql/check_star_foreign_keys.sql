-- uses: all_facts
WITH members (state, column_name, value) AS (
    SELECT 'final', 'content_key', content_key FROM dim_contents_load
    UNION ALL SELECT 'final', 'account_key', account_key FROM dim_accounts_load
    UNION ALL SELECT 'final', 'subscription_key', subscription_key FROM dim_subscriptions_load
    UNION ALL SELECT 'first_load', 'content_key', content_key FROM dim_contents_initial
    UNION ALL SELECT 'first_load', 'account_key', account_key FROM dim_accounts_initial
    UNION ALL SELECT 'first_load', 'subscription_key', subscription_key FROM keyed_plan_lists WHERE is_first
    UNION ALL SELECT 'first_load', 'subscription_key', 'NA'
    UNION ALL SELECT unnest(['final', 'first_load']), 'date_key', strftime(day, '%Y%m%d')
    FROM generate_series(DATE '2010-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days (day)
),
key_columns AS (
    SELECT table_name, unnest([own_key, 'account_key', 'date_key']) AS column_name
    FROM (
        VALUES
            ('fact_content_creation', 'content_key'),
            ('fact_subscription_snapshot', 'subscription_key'),
            ('fact_subscription_first_seen', 'subscription_key')
    ) AS facts (table_name, own_key)
),
used AS (
    UNPIVOT (SELECT * REPLACE (date_key::TEXT AS date_key) FROM all_facts)
    ON content_key, account_key, subscription_key, date_key INTO NAME column_name VALUE value
)
SELECT
    state,
    table_name,
    column_name,
    count(used.value) AS rows_checked,
    count(used.value) FILTER (members.value IS NULL) AS orphan_rows,
    count(DISTINCT used.value) FILTER (members.value IS NULL) AS orphan_keys
FROM (SELECT unnest(['final', 'first_load']) AS state, * FROM key_columns)
LEFT JOIN used USING (table_name, column_name)
LEFT JOIN members USING (state, column_name, value)
GROUP BY ALL
