SELECT cust_person_id, DATE '2024-10-01' - max(buy_date) FILTER (buy_date < '2024-10-01') AS recency_days,
       bool_or(buy_date BETWEEN '2024-10-01' AND '2024-12-31') AS bought_again
FROM buys_details
GROUP BY ALL
HAVING recency_days IS NOT NULL
