SELECT product_id, price, coalesce(price > 0 AND product_id % 5 = 0, false) AS held_out FROM products
