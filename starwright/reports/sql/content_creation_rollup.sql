-- uses: content_creation_wide
SELECT
    ['month', 'quarter', 'year', 'total'][bit_count(grouping(year, quarter, month)) + 1] AS level,
    year,
    quarter,
    month,
    count(*) AS creations,
    count(*) FILTER (is_weekend) AS weekend_creations,
    count(DISTINCT account_id) AS creators
FROM (
    SELECT
        *, year(calendar_date)::INT AS year, quarter(calendar_date)::INT AS quarter, month(calendar_date)::INT AS month
    FROM content_creation_wide
)
GROUP BY ROLLUP (year, quarter, month)
