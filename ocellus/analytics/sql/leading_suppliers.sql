WITH deliveries AS (
    SELECT *, unit_cost = min(unit_cost) OVER product AND count(DISTINCT supplier_id) OVER product > 1 AS is_cheapest
    FROM (SELECT DISTINCT ON (supplier_id, product_id, supply_date) * FROM supplies_details ORDER BY received_at DESC)
    JOIN products USING (product_id)
    WHERE year(supply_date) = 2024 AND quantity > 0 AND unit_cost > 0
    WINDOW product AS (PARTITION BY product_id)
), figures AS (
    SELECT category, supplier_id, sum(quantity)::BIGINT AS units, count(DISTINCT product_id) AS product_count,
           count(DISTINCT product_id) FILTER (is_cheapest) AS cheapest_count
    FROM deliveries
    GROUP BY ALL
), leaders AS (
    SELECT *,
           row_number() OVER (PARTITION BY category ORDER BY units DESC, supplier_id) <= 3 AS top_units,
           row_number() OVER (PARTITION BY category ORDER BY product_count DESC, supplier_id) <= 3 AS top_products,
           row_number() OVER (PARTITION BY category ORDER BY cheapest_count DESC, supplier_id) <= 3 AS top_cheapest
    FROM figures
    QUALIFY top_units OR top_products OR top_cheapest
)
FROM leaders
UNION ALL
SELECT 'No data', 0, 0, 0, 0, false, false, false WHERE NOT EXISTS (FROM leaders)
