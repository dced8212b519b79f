-- uses: touched_contents
WITH offered AS (
    SELECT
        *,
        list_max(coalesce(
            [if(offer.attribute_name = 'Categoría', offer.string_value, stored.category) FOR offer IN offers],
            [stored.category]
        )) AS category,
        list_max(coalesce(
            [if(offer.attribute_name = 'Duración', offer.decimal_value, stored.duration) FOR offer IN offers],
            [stored.duration]
        ))::DECIMAL(12, 2) AS duration
    FROM touched_contents
),
compared AS (
    SELECT
        *,
        title <> stored.title OR description <> stored.description AS is_reworded,
        content_type <> stored.content_type OR category <> stored.category OR duration <> stored.duration
            AS is_versioned
    FROM offered
)
SELECT
    content_id, title, description, content_type, category, duration, updated_at,
    stored.content_key AS existing_key,
    if(existing_key IS NULL, 'I', if(is_reworded OR is_versioned, 'U', 'S')) AS change_flag,
    if(is_versioned, '2', '1') AS scd_type
FROM compared
