-- uses: plan_starts, latest_quotas
WITH starts AS (FROM plan_starts LEFT JOIN latest_quotas USING (subscription_id))
SELECT
    before.subscription_id AS from_subscription_id,
    after.subscription_id AS to_subscription_id,
    coalesce(['down', 'level', 'up'][sign(after.quota::BIGINT - before.quota) + 2], 'unknown') AS direction,
    count(*) AS moves,
    count(DISTINCT after.account_id) AS accounts
FROM starts AS after ASOF JOIN starts AS before
    ON after.account_id = before.account_id AND after.start_date > before.start_date
WHERE from_subscription_id <> to_subscription_id
GROUP BY ALL
