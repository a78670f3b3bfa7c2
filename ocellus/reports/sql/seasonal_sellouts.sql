WITH seasons AS (
    SELECT season, unnest(months) AS month
    FROM (VALUES ('Winter', [12, 1, 2]), ('Spring', [3, 4, 5]), ('Summer', [6, 7, 8]), ('Fall', [9, 10, 11]))
        AS named (season, months)
), sold AS (
    SELECT product_id, season, sum(quantity)::BIGINT AS total_sold
    FROM buys_details JOIN seasons ON month = month(buy_date)
    GROUP BY ALL
), supplied AS (
    SELECT product_id, season, sum(quantity)::BIGINT AS total_supplied
    FROM supplies_details JOIN seasons ON month = month(supply_date)
    GROUP BY ALL
), result AS (
    SELECT product_id, model, season, total_sold, total_supplied
    FROM sold JOIN supplied USING (product_id, season) JOIN products USING (product_id)
    WHERE total_sold >= total_supplied
)
FROM result
UNION ALL SELECT 0, 'No data', 'No data', 0, 0 WHERE NOT EXISTS (FROM result)
ORDER BY season, product_id
