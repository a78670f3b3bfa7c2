SELECT brand, price, product_id, model FROM products
ORDER BY brand NULLS LAST, price DESC NULLS LAST, product_id
