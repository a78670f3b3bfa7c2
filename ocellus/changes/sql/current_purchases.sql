SELECT DISTINCT ON (cust_person_id, product_id, buy_date)
       *, min(received_at) OVER (PARTITION BY cust_person_id, product_id, buy_date) AS first_received_at
FROM buys_details
ORDER BY received_at DESC
