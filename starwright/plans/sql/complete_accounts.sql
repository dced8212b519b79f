-- uses: account_rows
SELECT DISTINCT md5(concat(account_id, account_name, email, created_at, updated_at)) AS account_key, *
FROM account_rows
WHERE COLUMNS(* EXCLUDE (extract_date)) IS NOT NULL
