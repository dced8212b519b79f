-- uses: first_delivered_contents, plan_starts
SELECT month_start, subscription_id, count(*) AS contents, count(DISTINCT content.account_id) AS creators
FROM first_delivered_contents AS content ASOF LEFT JOIN plan_starts AS start
    ON content.account_id = start.account_id AND created_at::DATE >= start_date
GROUP BY ALL
