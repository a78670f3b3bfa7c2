SELECT cust_person_id, product_id, buy_date, quantity * price AS list_value, list_value - total_sale_value AS discount
FROM buys_details JOIN products USING (product_id)
