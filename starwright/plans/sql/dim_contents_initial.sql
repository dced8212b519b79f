WITH contents AS (
    SELECT DISTINCT
        content_id,
        title,
        description,
        content_type,
        (
            SELECT max(string_value) FROM content_attributes_historical AS attribute
            WHERE attribute.content_id = content.content_id AND attribute_name = 'Categoría'
        ) AS category,
        (
            SELECT max(decimal_value) FROM content_attributes_historical AS attribute
            WHERE attribute.content_id = content.content_id AND attribute_name = 'Duración'
        ) AS duration,
        created_at,
        updated_at
    FROM contents_historical AS content
    WHERE COLUMNS(['title', 'content_type', 'created_at', 'updated_at']) IS NOT NULL
),
members AS (
    SELECT
        md5(concat(
            content_id, title, description, content_type, category, coalesce(duration, -1.00), created_at, updated_at
        )) AS content_key,
        * REPLACE (round(duration)::INT AS duration)
    FROM contents
    UNION ALL BY NAME
    SELECT
        'NA' AS content_key,
        'No Aplica' AS title,
        'NA' AS content_type,
        TIMESTAMP '1900-01-01' AS created_at,
        TIMESTAMP '1900-01-01' AS updated_at
)
SELECT *, DATE '1900-01-01' AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_current FROM members
