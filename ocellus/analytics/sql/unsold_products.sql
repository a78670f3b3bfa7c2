WITH bought AS (
    SELECT product_id, sum(quantity) AS units_out, max(buy_date) FILTER (quantity > 0) AS last_sold
    FROM buys_details WHERE buy_date <= '2024-12-31' GROUP BY ALL
), delivered AS (
    SELECT product_id, sum(quantity) AS units_in FROM supplies_details WHERE supply_date <= '2024-12-31' GROUP BY ALL
)
SELECT product_id, model, last_sold, (coalesce(units_in, 0) - coalesce(units_out, 0))::BIGINT AS on_hand,
       greatest(on_hand, 0) * price AS list_value
FROM products LEFT JOIN bought USING (product_id) LEFT JOIN delivered USING (product_id)
WHERE last_sold IS NULL OR last_sold < '2024-10-01'
