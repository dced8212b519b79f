-- uses: account_delta, dim_accounts_initial
SELECT
    account_id,
    CASE
        WHEN stored.account_key IS NULL THEN 'I'
        WHEN (sent.account_name, sent.email) = (stored.account_name, stored.email) THEN 'S'
        ELSE 'U'
    END AS change_flag,
    coalesce(sent.account_name <> stored.account_name, false) AS name_changed,
    coalesce(sent.email <> stored.email, false) AS email_changed,
    sent.updated_at::DATE AS effective_date
FROM account_delta AS sent LEFT JOIN dim_accounts_initial AS stored USING (account_id)
