-- uses: dim_accounts_history_rebuild
FROM dim_accounts_history_rebuild
