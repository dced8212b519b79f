-- uses: fact_subscription_first_seen_load
WITH firsts AS (
    SELECT make_date(date_key // 10000, date_key // 100 % 100, 1) AS month_start, subscription_id, subscription_name
    FROM fact_subscription_first_seen_load
    JOIN dim_accounts_load USING (account_key)
    JOIN dim_subscriptions_load USING (subscription_key)
    WHERE account_key <> 'NA'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY date_key, subscription_id DESC) = 1
)
SELECT *, (sum(new_accounts) OVER (PARTITION BY subscription_id ORDER BY month_start))::BIGINT AS total_accounts
FROM (SELECT *, count(*) AS new_accounts FROM firsts GROUP BY ALL)
