SELECT lower(trim(brand, ' ')) AS plain_brand, count(*) AS products, count(DISTINCT brand) AS spellings
FROM products
GROUP BY ALL
