WITH sales AS (
    SELECT strftime(buy_date, '%Y-%m') AS year_month, brand, quantity
    FROM buys_details JOIN products USING (product_id)
    WHERE contains(lower(category), 'sunglasses')
), result AS (
    SELECT year_month, brand, sum(quantity)::BIGINT AS total_sold
    FROM sales
    GROUP BY CUBE (year_month, brand)
    HAVING count(*) > 0
)
FROM result
UNION ALL SELECT 'No data', 'No data', 0 WHERE NOT EXISTS (FROM result)
ORDER BY year_month NULLS LAST, total_sold DESC NULLS FIRST, brand NULLS LAST
LIMIT 5
