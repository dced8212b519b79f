FROM accounts_subscription_historical UNION ALL BY NAME FROM accounts_subscription_daily
