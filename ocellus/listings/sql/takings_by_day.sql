SELECT buy_date, count(*) AS purchases, coalesce(sum(total_sale_value), 0) AS billed FROM buys_details GROUP BY ALL
