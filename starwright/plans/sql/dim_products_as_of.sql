SELECT
    product_id, product_key, description, category, valid_from, valid_to,
    count(*) OVER (PARTITION BY product_id) AS valid_versions
FROM dim_products
WHERE DATE '2024-06-30' BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31')
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, product_key DESC) = 1
