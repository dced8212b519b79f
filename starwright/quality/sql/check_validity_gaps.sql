WITH covering AS (
    SELECT product_id, valid_from, coalesce(valid_to, DATE '9999-12-31') AS last_day
    FROM dim_products
    WHERE valid_from <= last_day
)
SELECT
    product_id,
    ended.last_day + 1 AS gap_from,
    min(later.valid_from) - 1 AS gap_to,
    (gap_to - gap_from + 1)::INT AS gap_days
FROM covering AS ended JOIN covering AS later USING (product_id)
WHERE later.last_day > ended.last_day
GROUP BY product_id, ended.last_day
HAVING gap_days > 0
