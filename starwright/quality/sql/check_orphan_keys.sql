-- uses: account_rows, content_rows, attribute_rows, subscription_rows
WITH orphans (entity, extract_date, column_name, missing_id) AS (
    SELECT 'contents', extract_date, 'account_id', account_id
    FROM content_rows ANTI JOIN account_rows USING (account_id)
    UNION ALL
    SELECT 'accounts_subscription', extract_date, 'account_id', account_id
    FROM subscription_rows ANTI JOIN account_rows USING (account_id)
    UNION ALL
    SELECT 'content_attributes', extract_date, 'content_id', content_id
    FROM attribute_rows ANTI JOIN content_rows USING (content_id)
    UNION ALL
    SELECT 'accounts_subscription', extract_date, 'subscription_id', subscription_id
    FROM subscription_rows ANTI JOIN subscription_extracts USING (subscription_id)
)
SELECT
    entity || if(extract_date IS NULL, '_historical', '_daily') AS table_name,
    column_name,
    missing_id,
    count(*) AS row_count
FROM orphans
WHERE missing_id IS NOT NULL
GROUP BY ALL
