SELECT product_id, sum(units_in)::BIGINT AS units_in, sum(units_out)::BIGINT AS units_out,
       arg_max(closing_stock, stock_date) AS on_hand, max(stock_date) AS last_movement, on_hand <= 0 AS sold_out
FROM (${ocellus.analytics.stock_ledger})
GROUP BY product_id
