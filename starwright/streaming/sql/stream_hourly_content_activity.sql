SELECT
    date_trunc('hour', updated_at) AS hour_start,
    content_type,
    count(*) FILTER (updated_at = created_at) AS creations,
    count(*) - creations AS edits
FROM (SELECT DISTINCT content_id, content_type, created_at, updated_at FROM contents_daily)
WHERE updated_at IS NOT NULL
GROUP BY hour_start, content_type
