SELECT product_key, product_id, valid_from, valid_to
FROM dim_products
WHERE valid_now = '1' AND valid_to <> DATE '9999-12-31'
