WITH prices AS (
    SELECT product_id, price, NULL AS change_id, NULL AS changed_at FROM products
    UNION
    SELECT product_id, amount, change_id, changed_at
    FROM change_log SEMI JOIN products USING (product_id)
    WHERE kind = 'set_price'
), versions AS (
    FROM prices
    QUALIFY change_id IS NULL
         OR price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY change_id NULLS FIRST)
)
SELECT product_id, row_number() OVER in_turn::INT AS version, price,
       change_id AS from_change_id, lead(change_id) OVER in_turn AS to_change_id,
       changed_at AS valid_from, lead(changed_at) OVER in_turn AS valid_to, to_change_id IS NULL AS is_current
FROM versions
WINDOW in_turn AS (PARTITION BY product_id ORDER BY change_id NULLS FIRST)
