-- uses: complete_accounts
WITH days AS (
    FROM complete_accounts
    QUALIFY row_number() OVER (
        PARTITION BY account_id, updated_at::DATE ORDER BY updated_at DESC, extract_date DESC NULLS LAST
    ) = 1
),
starts AS (
    FROM days
    QUALIFY [account_name, email] IS DISTINCT FROM
        lag([account_name, email]) OVER (PARTITION BY account_id ORDER BY updated_at)
)
SELECT
    account_id,
    updated_at,
    account_name,
    email,
    if(row_number() OVER in_time = 1, DATE '1900-01-01', updated_at::DATE) AS valid_from,
    coalesce(lead(updated_at::DATE) OVER in_time - 1, DATE '9999-12-31') AS valid_to,
    lead(updated_at) OVER in_time IS NULL AS is_current
FROM starts
WINDOW in_time AS (PARTITION BY account_id ORDER BY updated_at)
