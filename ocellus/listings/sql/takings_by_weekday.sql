SELECT isodow(day)::INT AS day_number, dayname(day) AS weekday,
       count(buy_date) AS purchases, coalesce(sum(total_sale_value), 0) AS billed
FROM generate_series(DATE '2024-01-01', DATE '2024-01-07', INTERVAL 1 DAY) AS week (day)
LEFT JOIN buys_details ON isodow(buy_date) = isodow(day)
GROUP BY ALL
