WITH result AS (
    SELECT product_id, model, price, min(unit_cost) AS lowest_cost
    FROM products JOIN supplies_details USING (product_id)
    GROUP BY ALL
    HAVING price < lowest_cost
)
FROM result UNION ALL SELECT 0, 'No data', 0, 0 WHERE NOT EXISTS (FROM result)
