-- uses: attribute_rows
SELECT
    attribute_name,
    count(*) AS row_count,
    count(string_value) AS text_rows,
    count(decimal_value) AS number_rows,
    count(DISTINCT content_id) AS contents,
    coalesce(attribute_name IN ('Categoría', 'Duración'), false) AS feeds_dimension
FROM attribute_rows
GROUP BY attribute_name
