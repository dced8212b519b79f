-- uses: content_creation_wide
WITH counted AS (
    SELECT
        date_trunc('month', calendar_date)::DATE AS month_start,
        account_id,
        current_account_name AS account_name,
        count(*) AS creations
    FROM content_creation_wide
    GROUP BY ALL
)
SELECT
    month_start,
    (rank() OVER (PARTITION BY month_start ORDER BY account_id IS NULL, creations DESC, account_id))::INT AS place,
    account_id,
    account_name,
    creations,
    creations / sum(creations) OVER (PARTITION BY month_start) AS share
FROM counted
QUALIFY place <= 10 AND account_id IS NOT NULL
