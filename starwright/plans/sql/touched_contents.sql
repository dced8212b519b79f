-- uses: dim_contents_initial
WITH latest AS (
    SELECT DISTINCT * FROM contents_daily QUALIFY extract_date = max(extract_date) OVER (PARTITION BY content_id)
),
attributes AS (
    SELECT
        content_id,
        max(string_value) FILTER (attribute_name = 'Categoría') AS sent_category,
        max(decimal_value) FILTER (attribute_name = 'Duración') AS sent_duration,
        max(created_at) AS set_at,
        list(attribute) AS offers
    FROM content_attributes_daily AS attribute
    GROUP BY content_id
)
SELECT
    content_id,
    coalesce(latest.title, stored.title) AS title,
    coalesce(latest.description, stored.description) AS description,
    coalesce(latest.content_type, stored.content_type) AS content_type,
    coalesce(latest.updated_at, set_at) AS updated_at,
    sent_category,
    sent_duration,
    offers,
    stored
FROM latest FULL JOIN attributes USING (content_id) LEFT JOIN dim_contents_initial AS stored USING (content_id)
