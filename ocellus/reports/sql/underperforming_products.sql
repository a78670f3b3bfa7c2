WITH totals AS (
    SELECT product_id, sum(quantity)::BIGINT AS total_qty, avg(sum(quantity)) OVER () AS mean
    FROM buys_details
    WHERE buy_date BETWEEN '2024-10-01' AND '2024-12-31'
    GROUP BY product_id
), result AS (
    SELECT product_id, model, total_qty FROM totals JOIN products USING (product_id) WHERE total_qty < mean
)
FROM result
UNION ALL SELECT 0, 'No data', 0 WHERE NOT EXISTS (FROM result)
ORDER BY total_qty, product_id
LIMIT 5
