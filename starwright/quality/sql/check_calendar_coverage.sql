-- uses: content_rows, subscription_rows
SELECT entity || if(extract_date IS NULL, '_historical', '_daily') AS table_name, fact_date, count(*) AS row_count
FROM (
    SELECT 'contents' AS entity, extract_date, created_at::DATE AS fact_date FROM content_rows
    UNION ALL
    SELECT 'accounts_subscription', extract_date, start_date FROM subscription_rows
)
WHERE fact_date IS NULL OR year(fact_date) NOT BETWEEN 2010 AND 2030
GROUP BY ALL
