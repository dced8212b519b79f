-- uses: keyed_plan_starts
SELECT
    subscription_id,
    before.subscription_key AS old_key,
    after.subscription_key AS new_key,
    old_key <> new_key AS key_changed,
    (
        SELECT count(DISTINCT (account_key, start_date)) FROM keyed_plan_starts AS start
        WHERE start.subscription_id = before.subscription_id
            AND start.extract_date IS NULL
            AND year(start_date) BETWEEN 2010 AND 2030
    ) AS fact_rows
FROM keyed_plan_lists AS before JOIN dim_subscriptions_load AS after USING (subscription_id)
WHERE is_first AND after.subscription_key <> 'NA'
