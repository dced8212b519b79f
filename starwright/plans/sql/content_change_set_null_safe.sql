-- uses: touched_contents
WITH compared AS (
    SELECT
        *,
        coalesce(sent_category, stored.category) AS category,
        coalesce(round(sent_duration)::INT, stored.duration) AS duration,
        [coalesce(text, 'UNKNOWN') FOR text IN [title, description]]
            <> [coalesce(text, 'UNKNOWN') FOR text IN [stored.title, stored.description]] AS is_reworded,
        [coalesce(text, 'UNKNOWN') FOR text IN [content_type, category]]
            <> [coalesce(text, 'UNKNOWN') FOR text IN [stored.content_type, stored.category]]
            OR duration IS DISTINCT FROM stored.duration AS is_versioned
    FROM touched_contents
)
SELECT
    content_id, title, description, content_type, category, duration, updated_at,
    stored.content_key AS existing_key,
    if(existing_key IS NULL, 'I', if(is_reworded OR is_versioned, 'U', 'S')) AS change_flag,
    if(is_versioned, '2', '1') AS scd_type
FROM compared
