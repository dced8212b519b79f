WITH keyed (table_name, key_id, key_detail, whole_row) AS (
    SELECT 'accounts_historical', account_id, NULL, to_json(t) FROM accounts_historical AS t
    UNION ALL SELECT 'accounts_daily', account_id, NULL, to_json(t) FROM accounts_daily AS t
    UNION ALL SELECT 'contents_historical', content_id, NULL, to_json(t) FROM contents_historical AS t
    UNION ALL SELECT 'contents_daily', content_id, NULL, to_json(t) FROM contents_daily AS t
    UNION ALL SELECT 'stg_products', product_id, NULL, to_json(t) FROM stg_products AS t
    UNION ALL SELECT 'content_attributes_historical', content_id, attribute_name, to_json(t)
    FROM content_attributes_historical AS t
    UNION ALL SELECT 'accounts_subscription_historical', account_id, start_date::TEXT, to_json(t)
    FROM accounts_subscription_historical AS t
)
SELECT table_name, key_id, key_detail, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM keyed
GROUP BY ALL
HAVING row_count > 1
