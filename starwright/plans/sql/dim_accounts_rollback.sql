-- uses: dim_accounts_load
SELECT state, account_key, account_id, valid_from, valid_to, is_current
FROM (
    SELECT 'after_failure' AS state, * FROM dim_accounts_initial
    UNION ALL
    SELECT 'after_retry', * FROM dim_accounts_load
)
