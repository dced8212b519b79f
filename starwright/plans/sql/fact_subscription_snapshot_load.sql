-- uses: keyed_plan_starts
WITH filed AS (
    SELECT *, if(extract_date IS NULL, max(start_date) FILTER (extract_date IS NULL) OVER (), start_date) AS day
    FROM keyed_plan_starts
)
SELECT DISTINCT account_key, subscription_key, strftime(day, '%Y%m%d')::INT AS date_key
FROM filed
WHERE year(day) BETWEEN 2010 AND 2030
QUALIFY extract_date IS NULL OR coalesce(day > max(day) FILTER (extract_date IS NULL) OVER (), true)
