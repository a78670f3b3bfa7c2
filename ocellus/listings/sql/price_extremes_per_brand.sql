SELECT brand, product_id, price,
       row_number() OVER (PARTITION BY brand ORDER BY price DESC, product_id) <= 3 AS dearest,
       row_number() OVER (PARTITION BY brand ORDER BY price, product_id) <= 3 AS cheapest
FROM products
WHERE price > 0
QUALIFY dearest OR cheapest
