SELECT category, coalesce(sum(quantity * price), 0) AS revenue,
       round(((revenue * 10000000)::HUGEINT // nullif(sum(revenue) OVER () * 100, 0)::HUGEINT)::BIGINT * 0.001, 2)
           AS pct_of_total
FROM buys_details JOIN products USING (product_id)
GROUP BY category
