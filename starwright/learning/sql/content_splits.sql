-- The contents to categorize, without the model's prediction.
SELECT
    content_id,
    if(category IS NULL, 'unlabelled', if(created_at < DATE '2024-10-01', 'train', 'test')) AS split,
    category
FROM (SELECT DISTINCT content_id, created_at FROM contents_historical)
LEFT JOIN (
    SELECT content_id, max(string_value) AS category
    FROM content_attributes_historical
    WHERE attribute_name = 'Categoría'
    GROUP BY content_id
) USING (content_id)
