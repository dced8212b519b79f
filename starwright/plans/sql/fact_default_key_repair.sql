-- uses: nearest_creation_keys
SELECT DISTINCT
    content_id,
    account_id,
    date_key,
    content_key AS old_content_key,
    nearest_content_key AS new_content_key,
    account_key AS old_account_key,
    nearest_account_key AS new_account_key
FROM nearest_creation_keys
WHERE fate = 'loaded' AND (content_key, account_key) <> (nearest_content_key, nearest_account_key)
