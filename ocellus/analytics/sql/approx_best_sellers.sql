SELECT brand, product_id, sum(count(*)) OVER (PARTITION BY brand)::BIGINT AS brand_purchases,
       count(*) AS purchases_estimate
FROM buys_details JOIN products USING (product_id)
WHERE brand IS NOT NULL
GROUP BY brand, product_id
QUALIFY 100 * purchases_estimate >= brand_purchases
