-- uses: creation_sources
SELECT DISTINCT content_id, content_key, account_key, date_key
FROM creation_sources ANTI JOIN contents_historical USING (content_id)
WHERE is_dated
