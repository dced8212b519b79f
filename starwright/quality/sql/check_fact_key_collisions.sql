-- uses: creation_sources
SELECT content_key, account_key, date_key, count(DISTINCT content_id) AS contents
FROM creation_sources
WHERE fate = 'loaded'
GROUP BY ALL
HAVING contents > 1
