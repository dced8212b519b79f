-- uses: content_rows
SELECT
    content_id,
    any_value(
        COLUMNS(['account_id', 'title', 'description', 'content_type'])
        ORDER BY updated_at DESC NULLS LAST, extract_date DESC NULLS LAST
    ),
    max(updated_at) AS updated_at
FROM content_rows
GROUP BY content_id
