SELECT cust_person_id, product_id, buy_date, brand, model, price, quantity, total_sale_value
FROM buys_details JOIN products USING (product_id)
