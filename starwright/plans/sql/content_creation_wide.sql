-- uses: fact_content_creation_load
SELECT
    content_key, account_key, date_key, content_id, title, content_type, category, duration, account_id, account_name,
    (
        SELECT account_name FROM dim_accounts_load AS newest
        WHERE newest.is_current AND newest.account_id IS NOT DISTINCT FROM account.account_id
    ) AS current_account_name,
    strptime(date_key::TEXT, '%Y%m%d')::DATE AS calendar_date,
    isodow(calendar_date) > 5 AS is_weekend
FROM fact_content_creation_load
JOIN dim_contents_load USING (content_key)
JOIN dim_accounts_load AS account USING (account_key)
