-- uses: first_delivered_contents
SELECT
    account_id,
    month_start,
    count(*) AS contents,
    count(extract_date) AS added_contents,
    max(created_at) AS last_created_at
FROM first_delivered_contents
WHERE year(created_at) BETWEEN 2010 AND 2030
GROUP BY ALL
