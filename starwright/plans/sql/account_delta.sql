-- uses: complete_accounts
SELECT * EXCLUDE (extract_date)
FROM complete_accounts
QUALIFY extract_date = max(extract_date) OVER (PARTITION BY account_id)
