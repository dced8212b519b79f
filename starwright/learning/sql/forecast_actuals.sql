-- The forecast days with what happened and the baseline, without the model's forecast.
SELECT
    day::DATE AS calendar_date,
    (SELECT count(DISTINCT content_id) FROM contents_historical WHERE created_at::DATE = day) AS actual,
    (
        SELECT count(DISTINCT content_id) / 28 FROM contents_historical
        WHERE created_at::DATE BETWEEN DATE '2024-12-03' - 27 AND DATE '2024-12-03'
    ) AS baseline
FROM generate_series(DATE '2024-12-04', DATE '2024-12-31', INTERVAL 1 DAY) AS days (day)
