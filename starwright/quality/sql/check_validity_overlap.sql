SELECT DISTINCT one.product_key, product_id, one.valid_from, one.valid_to, one.valid_now
FROM dim_products AS one JOIN dim_products AS other USING (product_id)
WHERE NOT (one.product_key = other.product_key OR one.valid_to < other.valid_from OR other.valid_to < one.valid_from)
