SELECT product_id, count(DISTINCT cust_person_id) AS buyers FROM buys_details GROUP BY ALL
