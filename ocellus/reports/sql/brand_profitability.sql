WITH brands AS (
    SELECT
        brand,
        sum(quantity * price) AS revenue,
        round(fsum(quantity * coalesce(
            (SELECT avg(unit_cost) FROM supplies_details d WHERE d.product_id = b.product_id), 0
        )), 9) AS cost
    FROM buys_details b JOIN products USING (product_id)
    GROUP BY brand
), result AS (
    SELECT brand, revenue AS total_revenue, cost AS total_cost, revenue - cost AS total_profit,
           total_profit / revenue AS profit_margin
    FROM brands
    WHERE revenue <> 0 AND round(profit_margin, 12) > 0.2
)
FROM result
UNION ALL SELECT 'No data', 0, 0, 0, 0 WHERE NOT EXISTS (FROM result)
ORDER BY profit_margin DESC, brand NULLS LAST
