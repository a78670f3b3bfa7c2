SELECT product_id, concat_ws(' ', brand, model, color) AS title, price AS list_price FROM products
