FROM accounts_historical UNION ALL BY NAME FROM accounts_daily
