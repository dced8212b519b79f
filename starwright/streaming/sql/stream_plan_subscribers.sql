-- uses: subscription_rows
WITH accounts AS (
    SELECT
        arg_max(subscription_id, (start_date, subscription_id)) FILTER (extract_date IS NULL) AS opening,
        arg_max(subscription_id, (start_date, subscription_id)) AS final
    FROM subscription_rows
    WHERE subscription_id IS NOT NULL AND start_date <= DATE '2025-01-07'
    GROUP BY account_id
)
SELECT
    subscription_id,
    count(*) FILTER (final = subscription_id) AS subscribers,
    count(*) FILTER (opening IS DISTINCT FROM subscription_id) AS gained,
    count(*) FILTER (final <> subscription_id) AS lost
FROM (SELECT *, unnest(list_distinct([opening, final])) AS subscription_id FROM accounts)
WHERE subscription_id IS NOT NULL
GROUP BY subscription_id
