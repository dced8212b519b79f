SELECT subscription_id, arg_max(max_contents_per_month, extract_date) AS quota FROM subscription_extracts GROUP BY ALL
