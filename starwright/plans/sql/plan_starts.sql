-- uses: subscription_rows
SELECT account_id, start_date, max(subscription_id) AS subscription_id
FROM subscription_rows
WHERE subscription_id IS NOT NULL AND start_date IS NOT NULL
GROUP BY ALL
