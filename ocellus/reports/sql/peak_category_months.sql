SELECT strftime(buy_date, '%Y-%m') AS year_month, coalesce(sum(quantity), 0)::BIGINT AS total_sold
FROM buys_details JOIN products USING (product_id)
WHERE contains(lower(category), 'sunglasses')
GROUP BY year_month
ORDER BY total_sold DESC, year_month
LIMIT 5
