WITH current AS (
    SELECT product_id, product_key AS existing_key, description AS old_description, category AS old_category
    FROM dim_products
    WHERE valid_now = '1'
    QUALIFY product_key = max(product_key) OVER (PARTITION BY product_id)
),
compared AS (
    SELECT DISTINCT
        *,
        nullif(description, 'UNKNOWN') IS DISTINCT FROM nullif(old_description, 'UNKNOWN') AS is_reworded,
        nullif(category, 'UNKNOWN') IS DISTINCT FROM nullif(old_category, 'UNKNOWN') AS is_versioned
    FROM stg_products LEFT JOIN current USING (product_id)
)
SELECT
    * EXCLUDE (is_reworded, is_versioned),
    if(existing_key IS NULL, 'I', if(is_reworded OR is_versioned, 'U', 'S')) AS change_flag,
    if(is_versioned, '2', '1') AS scd_type,
    DATE '2025-01-01' AS valid_from,
    DATE '9999-12-31' AS valid_to
FROM compared
