-- The measures that accounts are segmented by, without the segment.
SELECT
    account_id,
    count(DISTINCT content_id) AS contents,
    count(DISTINCT created_at::DATE) AS active_days,
    (DATE '2024-12-31' - max(created_at)::DATE)::INT AS idle_days
FROM contents_historical
WHERE account_id IS NOT NULL AND year(created_at) IN (2023, 2024)
GROUP BY account_id
