SELECT strftime(buy_date, '%Y-%m') AS year_month, brand, count(*) AS purchases,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(quantity * price), 0) AS revenue
FROM (${ocellus.changes.current_purchases}) JOIN products USING (product_id)
GROUP BY year_month, brand
