-- uses: content_rows, latest_quotas
WITH plans AS (
    SELECT account_id, arg_max(subscription_id, (start_date, subscription_id)) AS subscription_id
    FROM accounts_subscription_historical
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY account_id
)
SELECT
    account_id,
    date_trunc('month', created_at)::DATE AS month_start,
    quota,
    count(DISTINCT content_id) FILTER (extract_date IS NULL) AS opening_contents,
    count(DISTINCT content_id) AS contents
FROM content_rows JOIN plans USING (account_id) JOIN latest_quotas USING (subscription_id)
WHERE created_at IS NOT NULL
GROUP BY ALL
HAVING opening_contents <= quota AND contents > quota
