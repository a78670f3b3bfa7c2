SELECT year, payment_method, grouping(year, payment_method)::INT AS level, count(*) AS purchases
FROM (SELECT year(buy_date)::INT AS year, payment_method FROM buys_details)
GROUP BY CUBE (year, payment_method)
HAVING purchases > 0
