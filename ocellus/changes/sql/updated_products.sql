WITH sizes AS (
    SELECT DISTINCT ON (product_id) product_id, change_id AS size_change_id, nullif(size_mm, '') AS new_size
    FROM change_log
    WHERE kind = 'set_size' AND coalesce(length(size_mm), 0) <= 50
    ORDER BY change_id DESC
), prices AS (
    SELECT DISTINCT ON (product_id) product_id, change_id AS price_change_id, amount
    FROM change_log
    WHERE kind = 'set_price'
    ORDER BY change_id DESC
)
SELECT products.* REPLACE (
           if(size_change_id IS NULL, size_mm, new_size) AS size_mm,
           if(price_change_id IS NULL, price, amount) AS price
       ),
       size_change_id, price_change_id
FROM products LEFT JOIN sizes USING (product_id) LEFT JOIN prices USING (product_id)
