-- uses: all_facts
SELECT
    strftime(moment, '%Y%m%d')::INT AS date_key,
    moment::DATE AS calendar_date,
    year(moment)::INT AS year,
    month(moment)::INT AS month,
    day(moment)::INT AS day,
    (isodow(moment) % 7)::TEXT AS weekday,
    isodow(moment) > 5 AS is_weekend,
    quarter(moment)::INT AS quarter,
    count(*) FILTER (table_name = 'fact_content_creation') AS creations,
    count(*) FILTER (table_name = 'fact_subscription_snapshot') AS snapshot_rows,
    count(*) FILTER (table_name = 'fact_subscription_first_seen') AS first_seen_rows,
    count(*) FILTER ('NA' IN (content_key, account_key, subscription_key)) AS default_rows
FROM generate_series(DATE '2010-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days (moment)
LEFT JOIN all_facts ON all_facts.date_key = strftime(moment, '%Y%m%d')::INT
GROUP BY moment
