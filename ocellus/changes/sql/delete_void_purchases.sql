FROM buys_details WHERE quantity IS DISTINCT FROM 0 AND total_sale_value IS DISTINCT FROM 0
