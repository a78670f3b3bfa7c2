SELECT product_id, supply_date AS stock_date, quantity AS units_in, NULL AS units_out FROM supplies_details
UNION ALL SELECT product_id, buy_date, NULL, quantity FROM buys_details
