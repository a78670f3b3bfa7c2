SELECT product_id, price,
       CASE WHEN coalesce(price, 0) <= 0 THEN 'unpriced' WHEN price < 100 THEN 'entry' WHEN price < 300 THEN 'mid'
            ELSE 'top' END AS tier
FROM products
