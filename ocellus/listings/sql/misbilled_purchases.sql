SELECT * EXCLUDE (received_at) FROM buys_details WHERE (quantity > 0) <> (total_sale_value > 0)
