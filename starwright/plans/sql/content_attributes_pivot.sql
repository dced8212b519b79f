-- uses: attribute_rows
SELECT
    content_id,
    first(string_value ORDER BY extract_date DESC NULLS LAST, string_value DESC)
        FILTER (attribute_name = 'Categoría' AND string_value IS NOT NULL) AS category,
    first(decimal_value ORDER BY extract_date DESC NULLS LAST, decimal_value DESC)
        FILTER (attribute_name = 'Duración' AND decimal_value IS NOT NULL) AS duration,
    count(DISTINCT attribute_name) FILTER (attribute_name NOT IN ('Categoría', 'Duración')) AS other_attributes
FROM attribute_rows
GROUP BY content_id
