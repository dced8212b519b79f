-- uses: complete_accounts
WITH compared AS (
    SELECT *, (account_name, email) IS DISTINCT FROM lag((account_name, email)) OVER delivered AS is_change
    FROM complete_accounts
    WINDOW delivered AS (PARTITION BY account_id ORDER BY extract_date NULLS FIRST)
), versions AS (
    SELECT account_id, (row_number() OVER added)::INTEGER AS version_no, account_key, account_name, email,
        CASE WHEN extract_date IS NULL THEN DATE '1900-01-01' ELSE updated_at::DATE END AS valid_from,
        coalesce((lead(updated_at) OVER added)::DATE - 1, DATE '9999-12-31') AS valid_to,
        lead(updated_at) OVER added IS NULL AS is_current
    FROM compared
    WHERE is_change
    WINDOW added AS (PARTITION BY account_id ORDER BY extract_date NULLS FIRST)
)
SELECT DISTINCT a.account_id, a.version_no,
    CASE WHEN a.account_key = b.account_key THEN 'duplicate_key' ELSE 'overlap' END AS violation,
    a.* EXCLUDE (account_id, version_no)
FROM versions AS a JOIN versions AS b ON a.account_id = b.account_id AND a.version_no <> b.version_no
WHERE a.account_key = b.account_key OR (a.valid_from <= b.valid_to AND a.valid_to >= b.valid_from)
