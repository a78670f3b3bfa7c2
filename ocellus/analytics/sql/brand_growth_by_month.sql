WITH active AS (
    SELECT brand, date_trunc('month', buy_date)::DATE AS month_start, sum(quantity * price) AS revenue
    FROM buys_details JOIN products USING (product_id)
    WHERE brand IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT brand, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM active
    GROUP BY brand
), filled AS (
    SELECT brand, month_start, coalesce(revenue, 0) AS revenue FROM calendar LEFT JOIN active USING (brand, month_start)
)
SELECT *,
       revenue - lag(revenue) OVER months AS change_on_month,
       if(lag(revenue, 12) OVER months > 0, revenue / lag(revenue, 12) OVER months - 1, NULL) AS growth_on_year,
       avg(revenue) OVER (months ROWS 2 PRECEDING) AS mean_3_months
FROM filled
WINDOW months AS (PARTITION BY brand ORDER BY month_start)
