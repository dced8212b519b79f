-- uses: product_change_set
-- The merged dimension without its serial keys, whose values are the job's own choice.
SELECT
    product_key AS previous_key,
    product_id,
    if(change_flag || scd_type = 'U1', change.description, stored.description) AS description,
    stored.category,
    stored.valid_from,
    if(change_flag || scd_type || valid_now = 'U21', change.valid_from - 1, stored.valid_to) AS valid_to,
    if(change_flag || scd_type || valid_now = 'U21', '0', valid_now) AS valid_now
FROM dim_products AS stored LEFT JOIN product_change_set AS change USING (product_id)
UNION ALL
SELECT NULL, product_id, description, category, valid_from, valid_to, '1'
FROM product_change_set
WHERE existing_key IS NULL OR scd_type = '2'
