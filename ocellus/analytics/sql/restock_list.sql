WITH stock AS (
    SELECT product_id, sum(units_in - units_out)::BIGINT AS on_hand,
           (sum(units_out) FILTER (stock_date >= '2024-10-17'))::BIGINT AS sold_90_days,
           (sold_90_days + 2) // 3 - on_hand AS order_units
    FROM (${ocellus.analytics.stock_ledger})
    WHERE stock_date < '2025-01-15'
    GROUP BY product_id
), offers AS (
    SELECT DISTINCT ON (product_id, supplier_id) product_id, supplier_id, unit_cost
    FROM supplies_details
    WHERE supply_date < '2025-01-15' AND unit_cost IS NOT NULL
    ORDER BY supply_date DESC, received_at DESC
), best AS (
    SELECT DISTINCT ON (product_id) * FROM offers ORDER BY unit_cost, supplier_id
)
FROM stock SEMI JOIN products USING (product_id) LEFT JOIN best USING (product_id)
WHERE sold_90_days > 0 AND order_units > 0
