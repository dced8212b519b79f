-- uses: content_creation_wide
WITH days AS (
    SELECT unnest(generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY))::DATE AS day
    FROM content_creation_wide
)
SELECT
    day AS calendar_date,
    count(*) FILTER (creation.calendar_date = day) AS creations,
    count(*) FILTER (creation.calendar_date > day - 7) / 7 AS mean_7d,
    count(*) AS running_total,
    count(DISTINCT account_id) FILTER (creation.calendar_date > day - 28) AS creators_28d
FROM days JOIN content_creation_wide AS creation ON creation.calendar_date <= day
GROUP BY day
