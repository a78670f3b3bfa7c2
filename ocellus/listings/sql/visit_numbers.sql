SELECT DISTINCT cust_person_id, buy_date,
       dense_rank() OVER (PARTITION BY cust_person_id ORDER BY buy_date)::INT AS visit
FROM buys_details
