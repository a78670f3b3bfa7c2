WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS held_by
    FROM (SELECT DISTINCT (cust_person_id, buy_date) AS basket, product_id FROM buys_details WHERE quantity > 0)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       baskets / a.held_by AS confidence_a_to_b, baskets / b.held_by AS confidence_b_to_a,
       baskets * (SELECT count(DISTINCT basket) FROM contents) / (a.held_by * b.held_by) AS lift
FROM contents a JOIN contents b USING (basket)
WHERE a.product_id < b.product_id
GROUP BY product_a, product_b, a.held_by, b.held_by
HAVING baskets >= 3
