SELECT payment_method, count(*) AS usage_count, count(DISTINCT cust_person_id) AS distinct_customers,
       row_number() OVER (ORDER BY usage_count DESC, payment_method NULLS LAST)::INT AS usage_rank
FROM buys_details JOIN persons ON person_id = cust_person_id AND is_customer
GROUP BY payment_method
