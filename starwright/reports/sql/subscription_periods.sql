-- uses: plan_starts
WITH ended AS (
    SELECT *, (
        SELECT coalesce(min(later.start_date) - 1, DATE '9999-12-31') FROM plan_starts AS later
        WHERE later.account_id = start.account_id
            AND later.start_date > start.start_date
            AND later.subscription_id <> start.subscription_id
    ) AS period_end
    FROM plan_starts AS start
)
SELECT account_id, min(start_date) AS period_start, period_end, subscription_id, count(*) - 1 AS renewals
FROM ended
GROUP BY ALL
