-- uses: all_facts
SELECT table_name, date_key, count(*) AS fact_rows, count(DISTINCT account_key) AS account_keys
FROM all_facts
GROUP BY ALL
