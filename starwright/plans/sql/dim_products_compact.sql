WITH marked AS (
    SELECT
        *,
        valid_from - lag(valid_to) OVER in_order = 1
            AND coalesce(category, 'UNKNOWN') = coalesce(lag(category) OVER in_order, 'UNKNOWN') AS continues
    FROM dim_products
    WINDOW in_order AS (PARTITION BY product_id ORDER BY valid_from, product_key)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (continues IS NOT TRUE) OVER (PARTITION BY product_id ORDER BY valid_from, product_key) AS run
    FROM marked
)
SELECT
    product_key,
    product_id,
    last_value(product_key) OVER whole_run AS surviving_key,
    first_value(valid_from) OVER whole_run AS valid_from,
    last_value(valid_to) OVER whole_run AS valid_to
FROM numbered
WINDOW whole_run AS (
    PARTITION BY product_id, run ORDER BY valid_from, product_key
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
