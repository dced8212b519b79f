-- uses: complete_accounts
SELECT *, DATE '1900-01-01' AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_current
FROM (
    SELECT * EXCLUDE (extract_date) FROM complete_accounts WHERE extract_date IS NULL
    UNION ALL BY NAME
    SELECT 'NA' AS account_key, 'No Aplica' AS account_name, 'na@example.com' AS email
)
