-- uses: keyed_plan_starts
SELECT DISTINCT account_key, subscription_key, strftime(start_date, '%Y%m%d')::INT AS date_key
FROM keyed_plan_starts
WHERE year(start_date) BETWEEN 2010 AND 2030
QUALIFY extract_date IS NULL OR account_key = 'NA' OR NOT bool_or(extract_date IS NULL) OVER (PARTITION BY account_key)
