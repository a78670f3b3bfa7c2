SELECT brand, category, month_start,
       coalesce(sum(quantity) FILTER (date_trunc('month', buy_date) = month_start), 0) AS actual_units,
       coalesce(sum(quantity) FILTER (buy_date BETWEEN '2023-07-01' AND '2024-06-30'), 0) / 12 AS baseline_units
FROM (
    SELECT *, unnest(generate_series(DATE '2024-07-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM buys_details JOIN products USING (product_id)
    WHERE quantity > 0 AND brand IS NOT NULL AND category IS NOT NULL
)
GROUP BY brand, category, month_start
HAVING min(buy_date) < '2024-07-01'
