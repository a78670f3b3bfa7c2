SELECT product_id, model, category FROM products WHERE lower(category) LIKE '%sunglasses%'
