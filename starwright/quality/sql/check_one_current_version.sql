SELECT
    product_id,
    count(*) FILTER (valid_now = '1') AS current_versions,
    count(*) AS versions,
    max(valid_from) AS last_valid_from
FROM dim_products
GROUP BY product_id
HAVING current_versions <> 1
