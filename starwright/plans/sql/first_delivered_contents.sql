-- uses: content_rows
SELECT content_id, account_id, created_at, extract_date, date_trunc('month', created_at)::DATE AS month_start
FROM content_rows
QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY extract_date NULLS FIRST) = 1 AND created_at IS NOT NULL
