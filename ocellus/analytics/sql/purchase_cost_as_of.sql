WITH costs AS (
    SELECT DISTINCT ON (product_id, supply_date) product_id, supply_date, supplier_id, unit_cost
    FROM supplies_details
    WHERE unit_cost IS NOT NULL
    ORDER BY received_at DESC, supplier_id
)
SELECT cust_person_id, b.product_id, buy_date, received_at, supply_date AS cost_date, supplier_id, unit_cost,
       total_sale_value - quantity * unit_cost AS gross_profit
FROM buys_details b ASOF LEFT JOIN costs c ON b.product_id = c.product_id AND buy_date >= supply_date
