-- uses: content_creation_wide
SELECT creation.category AS category_then, version.category AS category_now, count(*) AS creations
FROM content_creation_wide AS creation JOIN dim_contents_load AS version USING (content_id)
WHERE is_current
GROUP BY ALL
