-- uses: dim_accounts_load
SELECT account_id, account_key, account_name, email, valid_from, valid_to, is_current
FROM dim_accounts_load SEMI JOIN (FROM account_change_set WHERE change_flag = 'U') USING (account_id)
