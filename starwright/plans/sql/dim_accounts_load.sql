-- uses: account_change_set
WITH changes AS (SELECT account_id, effective_date FROM account_change_set WHERE change_flag <> 'S')
SELECT stored.* REPLACE (coalesce(effective_date - 1, valid_to) AS valid_to, effective_date IS NULL AS is_current)
FROM dim_accounts_initial AS stored LEFT JOIN changes USING (account_id)
UNION ALL
SELECT *, DATE '9999-12-31', true FROM account_delta JOIN changes USING (account_id)
