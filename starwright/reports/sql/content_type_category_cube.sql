-- uses: content_creation_wide
SELECT
    ['both', 'type', 'category', 'total'][grouping(content_type, category) + 1] AS level,
    content_type,
    category,
    count(*) AS creations,
    count(duration) AS timed_creations,
    sum(duration)::BIGINT AS total_minutes,
    avg(duration) AS mean_minutes
FROM content_creation_wide
GROUP BY CUBE (content_type, category)
