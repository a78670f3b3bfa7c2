SELECT ['Winter', 'Spring', 'Summer', 'Fall'][quarter(buy_date + INTERVAL 1 MONTH)] AS season,
       count(*) AS purchases, coalesce(sum(total_sale_value), 0) AS billed
FROM buys_details
GROUP BY ALL
