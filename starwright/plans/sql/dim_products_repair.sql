WITH mended AS (
    SELECT
        *,
        lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from, product_key) AS next_start,
        valid_now = '1' OR coalesce(valid_to, DATE '9999-12-31') = DATE '9999-12-31' AS is_open,
        coalesce(next_start - 1, if(is_open, DATE '9999-12-31', valid_to)) AS new_to,
        if(next_start IS NULL, if(is_open, '1', valid_now), '0') AS new_now
    FROM dim_products
)
SELECT
    product_key, product_id, description, category, valid_from,
    new_to AS valid_to,
    new_now AS valid_now,
    new_to IS DISTINCT FROM mended.valid_to OR new_now <> mended.valid_now AS repaired
FROM mended
