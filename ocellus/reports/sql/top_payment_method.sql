WITH result AS (
    SELECT payment_method, count(*) AS usage_count, count(DISTINCT cust_person_id) AS distinct_customers
    FROM buys_details
    WHERE cust_person_id IN (SELECT person_id FROM persons WHERE is_customer)
    GROUP BY payment_method
)
FROM result
UNION ALL SELECT 'No data', 0, 0 WHERE NOT EXISTS (FROM result)
ORDER BY usage_count DESC, payment_method NULLS LAST
LIMIT 1
