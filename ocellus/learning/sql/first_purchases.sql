SELECT cust_person_id, product_id, min(buy_date) < '2024-10-01' AS in_history
FROM buys_details JOIN products USING (product_id)
WHERE quantity > 0
GROUP BY ALL
