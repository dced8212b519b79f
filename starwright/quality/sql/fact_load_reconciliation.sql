-- uses: creation_sources
SELECT
    source_table,
    count(fate) AS source_rows,
    count(*) FILTER (fate = 'bad_date') AS bad_date_rows,
    count(*) FILTER (fate = 'below_mark') AS below_mark_rows,
    count(*) FILTER (fate = 'loaded')
        - count(DISTINCT (content_key, account_key, date_key)) FILTER (fate = 'loaded') AS merged_rows,
    count(DISTINCT (content_key, account_key, date_key)) FILTER (fate = 'loaded') AS loaded_rows
FROM (VALUES ('contents_historical', true), ('contents_daily', false)) AS sources (source_table, is_historical)
LEFT JOIN creation_sources ON is_historical = (extract_date IS NULL)
GROUP BY source_table
