SELECT cust_person_id, product_id, buy_date,
       round((total_sale_value / nullif(quantity, 0))::DECIMAL(38, 8), 2) AS unit_price
FROM buys_details
