-- uses: creation_sources
SELECT DISTINCT content_key, account_key, date_key FROM creation_sources WHERE fate = 'loaded'
