SELECT buy_date,
       count(*) FILTER (delay <= 7) AS purchases, coalesce(sum(total_sale_value) FILTER (delay <= 7), 0) AS billed,
       count(*) FILTER (delay > 7) AS late_purchases,
       coalesce(sum(total_sale_value) FILTER (delay > 7), 0) AS late_billed,
       max(delay)::INT AS max_delay_days
FROM (SELECT *, received_at::DATE - buy_date AS delay FROM buys_details)
GROUP BY buy_date
