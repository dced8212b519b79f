-- uses: content_change_set
WITH added AS (
    SELECT
        md5(content_id || array_to_string([
            coalesce(part, 'NA') FOR part IN [
                change.title,
                change.description,
                change.content_type,
                coalesce(sent_category, stored.category),
                coalesce(sent_duration::TEXT, stored.duration::TEXT)
            ]
        ], '')) AS content_key,
        change.* EXCLUDE (existing_key, change_flag, scd_type) REPLACE (round(duration)::INT AS duration),
        change.updated_at::DATE AS valid_from,
        DATE '9999-12-31' AS valid_to,
        true AS is_current
    FROM content_change_set AS change JOIN touched_contents USING (content_id)
    WHERE (change_flag = 'I' OR scd_type = '2')
        AND change.title IS NOT NULL AND change.content_type IS NOT NULL AND change.updated_at IS NOT NULL
),
reworded AS (FROM content_change_set WHERE change_flag = 'U' AND scd_type = '1')
SELECT first.* REPLACE (
    coalesce(reworded.title, first.title) AS title,
    coalesce(reworded.description, first.description) AS description,
    if(reworded.content_id IS NULL, first.updated_at, reworded.updated_at) AS updated_at,
    coalesce(added.valid_from - 1, first.valid_to) AS valid_to,
    added.content_id IS NULL AS is_current
)
FROM dim_contents_initial AS first LEFT JOIN reworded USING (content_id) LEFT JOIN added USING (content_id)
UNION ALL BY NAME
FROM added
