WITH result AS (
    SELECT model, sum(quantity)::BIGINT AS total_purchased
    FROM buys_details JOIN products USING (product_id)
    WHERE cust_person_id IN (
        SELECT person_id FROM persons WHERE is_customer AND dob BETWEEN '1984-01-16' AND '1995-01-15'
    )
    GROUP BY model
)
FROM result
UNION ALL SELECT 'No data', 0 WHERE NOT EXISTS (FROM result)
ORDER BY total_purchased DESC NULLS FIRST, model NULLS LAST
LIMIT 3
