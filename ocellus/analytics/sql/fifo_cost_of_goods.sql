WITH sold AS (
    SELECT product_id, buy_date, row_number() OVER (PARTITION BY product_id ORDER BY buy_date) AS unit
    FROM (SELECT *, unnest(range(quantity)) FROM buys_details WHERE quantity > 0)
), delivered AS (
    SELECT product_id, coalesce(unit_cost, 0) AS cost,
           row_number() OVER (PARTITION BY product_id ORDER BY supply_date, supplier_id, received_at) AS unit
    FROM (SELECT *, unnest(range(quantity)) FROM supplies_details WHERE quantity > 0)
)
SELECT product_id, strftime(buy_date, '%Y-%m') AS year_month, count(*) AS units_sold, count(cost) AS units_covered,
       coalesce(sum(cost), 0) AS cost_of_goods
FROM sold LEFT JOIN delivered USING (product_id, unit)
GROUP BY ALL
