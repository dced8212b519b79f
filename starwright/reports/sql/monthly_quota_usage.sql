-- uses: first_delivered_contents, plan_starts, latest_quotas
WITH usage AS (
    SELECT account_id, month_start, count(*) AS contents
    FROM first_delivered_contents
    WHERE account_id IS NOT NULL
    GROUP BY ALL
),
planned AS (
    SELECT usage.*, subscription_id
    FROM usage ASOF LEFT JOIN plan_starts AS start
        ON usage.account_id = start.account_id AND last_day(month_start) >= start_date
)
SELECT *, if(quota IS NULL, NULL, greatest(contents - quota, 0)) AS excess
FROM planned LEFT JOIN latest_quotas USING (subscription_id)
