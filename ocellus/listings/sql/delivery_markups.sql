SELECT supplier_id, product_id, supply_date, price / nullif(unit_cost, 0) AS markup
FROM supplies_details JOIN products USING (product_id)
