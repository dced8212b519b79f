-- uses: account_rows
WITH RECURSIVE held AS (
    SELECT DISTINCT
        account_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM account_rows
),
linking AS (FROM held WHERE address <> '' QUALIFY count(*) OVER (PARTITION BY address) <= 20),
links AS (
    SELECT one.account_id AS here, other.account_id AS there FROM linking AS one JOIN linking AS other USING (address)
),
reached (account_id, here) AS (
    SELECT DISTINCT account_id, account_id FROM held
    UNION
    SELECT account_id, there FROM reached JOIN links USING (here)
)
SELECT account_id, min(here) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY account_id
