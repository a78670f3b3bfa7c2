SELECT product_id, price, count(supply_date) AS deliveries, round(avg(unit_cost)::DECIMAL(38, 8), 2) AS mean_cost
FROM products LEFT JOIN supplies_details USING (product_id)
GROUP BY ALL
