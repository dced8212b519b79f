-- uses: keyed_plan_lists
WITH delta AS (
    FROM keyed_plan_lists
    WHERE NOT is_first
    QUALIFY extract_date = max(extract_date) OVER (PARTITION BY subscription_id)
),
first_load AS (FROM keyed_plan_lists WHERE is_first),
taken AS (
    FROM delta ANTI JOIN first_load USING (subscription_id, subscription_name, max_contents_per_month, updated_at)
)
SELECT * EXCLUDE (extract_date, is_first)
FROM (FROM taken UNION ALL FROM first_load ANTI JOIN taken USING (subscription_id))
UNION ALL
VALUES ('NA', -1, 'No Aplica', 0, TIMESTAMP '1900-01-01', TIMESTAMP '1900-01-01')
