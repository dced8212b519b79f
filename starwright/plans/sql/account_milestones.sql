-- uses: account_rows, content_rows, plan_starts
WITH signups AS (SELECT account_id, min(created_at)::DATE AS signup_date FROM account_rows GROUP BY ALL),
contents AS (SELECT account_id, min(created_at)::DATE AS first_content_date FROM content_rows GROUP BY ALL),
plans AS (
    SELECT account_id, min(start_date) AS first_plan_date, arg_min(subscription_id, start_date) AS first_subscription_id
    FROM plan_starts
    GROUP BY ALL
),
changes AS (
    SELECT account_id, min(start_date) AS first_change_date
    FROM plan_starts JOIN plans USING (account_id)
    WHERE subscription_id <> first_subscription_id
    GROUP BY ALL
)
SELECT *, (first_content_date - signup_date)::INT AS days_to_first_content
FROM signups
LEFT JOIN plans USING (account_id)
LEFT JOIN contents USING (account_id)
LEFT JOIN changes USING (account_id)
