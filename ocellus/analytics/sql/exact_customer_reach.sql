SELECT grouping(year_month, brand) AS level, year_month, brand,
       count(*) AS purchases, count(DISTINCT cust_person_id) AS buyers
FROM (SELECT *, strftime(buy_date, '%Y-%m') AS year_month FROM buys_details JOIN products USING (product_id))
GROUP BY CUBE (year_month, brand)
HAVING purchases > 0
