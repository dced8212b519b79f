-- uses: content_rows, dim_contents_load, dim_accounts_load
-- Every source row of the content fact, with the triple it gives and what becomes of it.
WITH sent AS (
    SELECT
        content_id,
        account_id,
        extract_date,
        created_at::DATE AS day,
        coalesce(year(created_at) BETWEEN 2010 AND 2030, false) AS is_dated
    FROM content_rows
)
SELECT
    *,
    coalesce((
        SELECT content_key FROM dim_contents_load AS version
        WHERE version.content_id = sent.content_id AND valid_from <= day AND day <= valid_to
    ), 'NA') AS content_key,
    coalesce((
        SELECT account_key FROM dim_accounts_load AS version
        WHERE version.account_id = sent.account_id AND valid_from <= day AND day <= valid_to
    ), 'NA') AS account_key,
    strftime(day, '%Y%m%d')::INT AS date_key,
    CASE
        WHEN NOT is_dated THEN 'bad_date'
        WHEN extract_date IS NULL THEN 'loaded'
        WHEN day <= max(day) FILTER (is_dated AND extract_date IS NULL) OVER () THEN 'below_mark'
        ELSE 'loaded'
    END AS fate
FROM sent
