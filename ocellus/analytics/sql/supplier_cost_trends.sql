WITH costs AS (
    SELECT supplier_id, product_id, supply_date, unit_cost,
           lag(unit_cost) OVER pair AS previous_cost,
           first(unit_cost) OVER pair AS first_cost,
           lead(supply_date) OVER pair IS NULL AS is_latest
    FROM (SELECT DISTINCT ON (supplier_id, product_id, supply_date) * FROM supplies_details ORDER BY received_at DESC)
    WHERE unit_cost > 0
    WINDOW pair AS (PARTITION BY supplier_id, product_id ORDER BY supply_date)
), prices AS (
    SELECT product_id, price, if(change_id IS NULL, price, amount) AS new_price,
           if(price > 0, new_price::DOUBLE / price::DOUBLE, NULL) AS price_index
    FROM products
    LEFT JOIN (SELECT DISTINCT ON (product_id) * FROM change_log WHERE kind = 'set_price' ORDER BY change_id DESC)
    USING (product_id)
)
SELECT supplier_id, product_id, supply_date, unit_cost, previous_cost,
       unit_cost::DOUBLE / first_cost::DOUBLE AS cost_index, is_latest, new_price, price_index,
       if(price_index IS NULL, NULL,
          unit_cost > first_cost AND unit_cost::DECIMAL(20, 2) * price > new_price::DECIMAL(20, 2) * first_cost
       ) AS rise_not_followed
FROM costs LEFT JOIN prices USING (product_id)
