SELECT DISTINCT *,
       CASE WHEN cust_person_id NOT IN (SELECT person_id FROM persons WHERE is_customer) THEN 'unknown_customer'
            WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
            WHEN warr_no IS NOT NULL AND warr_no NOT IN (SELECT warr_no FROM warranties) THEN 'unknown_warranty'
            ELSE 'accepted' END AS outcome
FROM buys_details
