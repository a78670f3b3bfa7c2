WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT cust_person_id, product_id FROM buys_details WHERE quantity > 0)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_buyers,
       shared_buyers / (a.buyers + b.buyers - shared_buyers) AS similarity
FROM bought a JOIN bought b USING (cust_person_id)
WHERE a.product_id < b.product_id
GROUP BY product_a, product_b, a.buyers, b.buyers
HAVING 5 * shared_buyers >= a.buyers + b.buyers - shared_buyers
