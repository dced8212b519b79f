-- uses: nearest_creation_keys
SELECT DISTINCT
    content_id,
    nearest_content_key AS content_key,
    nearest_account_key AS account_key,
    date_key,
    (extract_date - day)::INT AS days_late
FROM nearest_creation_keys
WINDOW content AS (PARTITION BY content_id)
QUALIFY is_dated
    AND extract_date = min(extract_date) OVER content
    AND NOT bool_or(extract_date IS NULL OR fate = 'loaded') OVER content
