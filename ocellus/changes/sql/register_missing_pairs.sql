WITH buys AS (SELECT person_id AS cust_person_id, product_id FROM product_links WHERE link = 'buys')
FROM buys
UNION ALL (
    SELECT cust_person_id, product_id
    FROM buys_details JOIN products USING (product_id) JOIN persons ON person_id = cust_person_id AND is_customer
    EXCEPT FROM buys
)
