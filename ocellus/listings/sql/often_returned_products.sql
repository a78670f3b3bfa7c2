SELECT product_id, count(*) AS purchases, count(*) FILTER (quantity < 0) AS returned
FROM buys_details
GROUP BY ALL
HAVING 100 * returned >= purchases
