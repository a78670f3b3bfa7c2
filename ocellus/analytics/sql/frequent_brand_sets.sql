WITH RECURSIVE held AS (
    SELECT DISTINCT cust_person_id, brand
    FROM buys_details JOIN products USING (product_id)
    WHERE quantity > 0 AND brand IS NOT NULL
), everyone AS (
    SELECT count(DISTINCT cust_person_id) FROM held
), sets AS (
    SELECT cust_person_id, [brand] AS brands FROM held
    UNION ALL
    SELECT cust_person_id, list_append(brands, brand)
    FROM sets JOIN held USING (cust_person_id)
    WHERE brand > brands[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY brands, brand) >= greatest(1000, (FROM everyone))
)
SELECT brands, len(brands)::INT AS set_size, count(*) AS buyers, buyers / (FROM everyone) AS support
FROM sets
WHERE len(brands) > 1
GROUP BY brands
