WITH contents AS (SELECT DISTINCT * FROM contents_daily),
attributes AS (
    SELECT
        content_id,
        extract_date,
        max(string_value) FILTER (attribute_name = 'Categoría') AS category,
        max(decimal_value) FILTER (attribute_name = 'Duración') AS duration,
        max(created_at) AS set_at
    FROM content_attributes_daily
    GROUP BY ALL
)
SELECT
    content_id,
    extract_date,
    if(contents.content_id IS NULL, 'attributes', if(attributes.content_id IS NULL, 'content', 'both')) AS sides,
    title,
    content_type,
    category,
    duration,
    coalesce(updated_at, set_at) AS updated_at
FROM contents FULL JOIN attributes USING (content_id, extract_date)
