SELECT product_id, stock_date,
       coalesce(sum(delivered), 0)::BIGINT AS units_in,
       coalesce(sum(bought), 0)::BIGINT AS units_out,
       sum(units_in - units_out) OVER (PARTITION BY product_id ORDER BY stock_date)::BIGINT AS closing_stock
FROM (
    SELECT product_id, supply_date AS stock_date, quantity AS delivered, 0 AS bought FROM supplies_details
    UNION ALL SELECT product_id, buy_date, 0, quantity FROM buys_details
)
GROUP BY product_id, stock_date
