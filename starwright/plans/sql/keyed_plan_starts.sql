-- uses: subscription_rows, dim_accounts_load, dim_subscriptions_load
SELECT
    *,
    coalesce((
        SELECT account_key FROM dim_accounts_load AS version
        WHERE version.account_id = sent.account_id AND valid_from <= start_date AND start_date <= valid_to
    ), 'NA') AS account_key,
    coalesce((
        SELECT subscription_key FROM dim_subscriptions_load AS plan
        WHERE plan.subscription_id = sent.subscription_id AND subscription_key <> 'NA'
    ), 'NA') AS subscription_key
FROM subscription_rows AS sent
