SELECT product_id, date_trunc('month', day)::DATE AS month_start, sum(bought)::BIGINT AS sold,
       sum(delivered)::BIGINT AS supplied
FROM (
    SELECT product_id, buy_date AS day, coalesce(quantity, 0) AS bought, NULL AS delivered FROM buys_details
    UNION ALL SELECT product_id, supply_date, NULL, coalesce(quantity, 0) FROM supplies_details
)
GROUP BY ALL
HAVING sold > supplied
