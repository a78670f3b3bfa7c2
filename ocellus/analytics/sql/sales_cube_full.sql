SELECT grouping(year_month, brand, category)::INT AS level, year_month, brand, category,
       count(*) AS purchases,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity * price), 0) AS list_revenue,
       coalesce(sum(total_sale_value), 0) AS billed,
       coalesce(sum(quantity * price - total_sale_value), 0) AS discount
FROM (SELECT *, strftime(buy_date, '%Y-%m') AS year_month FROM buys_details JOIN products USING (product_id))
GROUP BY CUBE (year_month, brand, category)
HAVING count(*) > 0
