SELECT * EXCLUDE (received_at) FROM buys_details WHERE month(buy_date) IN (6, 7, 8, 12)
