SELECT DISTINCT
    md5(concat(subscription_id, subscription_name, max_contents_per_month, created_at, updated_at)) AS subscription_key,
    *,
    extract_date = min(extract_date) OVER () AS is_first
FROM subscription_extracts
