FROM contents_historical UNION ALL BY NAME FROM contents_daily
