-- uses: content_rows
SELECT account_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM content_rows
WHERE account_id IS NOT NULL
GROUP BY account_id
QUALIFY estimated_rows * 100 >= total_rows
