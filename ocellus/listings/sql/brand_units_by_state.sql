SELECT state, brand, coalesce(sum(quantity), 0)::BIGINT AS units
FROM buys_details JOIN products USING (product_id) JOIN persons ON person_id = cust_person_id AND is_customer
GROUP BY ALL
