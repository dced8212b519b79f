-- uses: content_rows, subscription_rows, complete_accounts
SELECT
    account_id,
    md5('inferred account ' || account_id) AS account_key,
    min(coalesce(created_at::DATE, start_date)) AS first_seen,
    count(DISTINCT content_id) AS contents,
    count(DISTINCT subscription_id) AS plans
FROM (FROM content_rows UNION ALL BY NAME FROM subscription_rows) ANTI JOIN complete_accounts USING (account_id)
WHERE account_id IS NOT NULL
GROUP BY account_id
