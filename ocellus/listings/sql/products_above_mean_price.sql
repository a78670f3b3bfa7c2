SELECT product_id, model, price FROM products QUALIFY price * count(price) OVER () > sum(price) OVER ()
