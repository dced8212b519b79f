-- uses: complete_accounts, dim_accounts_initial
WITH RECURSIVE sent AS (
    SELECT
        * EXCLUDE (extract_date),
        row_number() OVER (PARTITION BY account_id ORDER BY extract_date NULLS FIRST) AS turn
    FROM complete_accounts
),
versions AS (
    FROM sent WHERE turn = 1
    UNION ALL
    SELECT sent.*
    FROM versions AS held JOIN sent USING (account_id)
    WHERE sent.turn > held.turn
        AND sent.updated_at > held.updated_at
        AND (sent.account_name, sent.email) <> (held.account_name, held.email)
    QUALIFY sent.turn = min(sent.turn) OVER (PARTITION BY sent.account_id)
)
SELECT
    * EXCLUDE (turn),
    if(turn = 1 AND account_id IN (SELECT account_id FROM dim_accounts_initial), DATE '1900-01-01', updated_at::DATE)
        AS valid_from,
    coalesce(lead(updated_at::DATE) OVER in_turn - 1, DATE '9999-12-31') AS valid_to,
    lead(turn) OVER in_turn IS NULL AS is_current
FROM versions
WINDOW in_turn AS (PARTITION BY account_id ORDER BY turn)
UNION ALL
FROM dim_accounts_initial WHERE account_key = 'NA'
