FROM content_attributes_historical UNION ALL BY NAME FROM content_attributes_daily
