WITH log AS (
    SELECT DISTINCT * REPLACE (nullif(warr_no, '') AS warr_no, nullif(payment_method, '') AS payment_method),
           EXISTS (
               FROM product_links l WHERE link = 'buys' AND l.person_id = c.person_id AND l.product_id = c.product_id
           ) AS pair_stored
    FROM change_log c
), pairs AS (
    SELECT *,
           CASE WHEN person_id IS NULL OR product_id IS NULL THEN 'null_key'
                WHEN pair_stored THEN 'duplicate_key'
                WHEN person_id NOT IN (SELECT person_id FROM persons WHERE is_customer)
                  OR product_id NOT IN (SELECT product_id FROM products) THEN 'orphan'
                WHEN row_number() OVER (PARTITION BY person_id, product_id ORDER BY change_id) > 1 THEN 'duplicate_key'
                ELSE 'applied' END AS outcome
    FROM log
    WHERE kind = 'insert_buys'
), purchases AS (
    SELECT *,
           CASE WHEN length(payment_method) > 50 OR quantity NOT BETWEEN -99999 AND 99999 THEN 'bad_value'
                WHEN person_id IS NULL OR product_id IS NULL OR buy_date IS NULL THEN 'null_key'
                WHEN EXISTS (
                    FROM buys_details b
                    WHERE b.cust_person_id = c.person_id AND b.product_id = c.product_id AND b.buy_date = c.buy_date
                ) THEN 'duplicate_key'
                WHEN warr_no IS NOT NULL AND warr_no NOT IN (SELECT warr_no FROM warranties) THEN 'orphan'
                WHEN NOT pair_stored AND NOT EXISTS (
                    FROM pairs p
                    WHERE p.outcome = 'applied' AND p.change_id < c.change_id
                      AND p.person_id = c.person_id AND p.product_id = c.product_id
                ) THEN 'orphan'
                ELSE 'applied' END AS alone
    FROM log c
    WHERE kind = 'insert_purchase'
)
FROM pairs
UNION ALL
SELECT * EXCLUDE (alone), if(alone <> 'bad_value' AND bool_or(alone = 'applied') OVER earlier, 'duplicate_key', alone)
FROM purchases
WINDOW earlier AS (
    PARTITION BY person_id, product_id, buy_date ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
