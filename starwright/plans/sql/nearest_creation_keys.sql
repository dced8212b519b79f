-- uses: creation_sources
SELECT
    *,
    coalesce(nullif(content_key, 'NA'), (
        SELECT arg_min(version.content_key, valid_from) FROM dim_contents_load AS version
        WHERE version.content_id = sent.content_id
    ), 'NA') AS nearest_content_key,
    coalesce(nullif(account_key, 'NA'), (
        SELECT arg_min(version.account_key, valid_from) FROM dim_accounts_load AS version
        WHERE version.account_id = sent.account_id
    ), 'NA') AS nearest_account_key
FROM creation_sources AS sent
