SELECT strftime(buy_date, '%Y-%m') AS year_month,
       coalesce(nullif(lower(trim(payment_method, ' ')), ''), 'unknown') AS method,
       count(*) AS purchases,
       count(*) / sum(count(*)) OVER (PARTITION BY year_month) AS share,
       coalesce(sum(total_sale_value), 0) AS billed,
       median(total_sale_value::DOUBLE) AS median_value
FROM buys_details
GROUP BY year_month, method
