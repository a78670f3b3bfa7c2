SELECT change_id, kind, outcome, (outcome = 'applied')::BIGINT AS rows_affected
FROM (${ocellus.changes.judged_inserts})
UNION ALL
SELECT change_id, kind,
       CASE WHEN kind = 'set_size' AND length(size_mm) > 50 THEN 'bad_value'
            WHEN kind = 'set_delivery_quantity' AND quantity NOT BETWEEN -99999 AND 99999 THEN 'bad_value'
            ELSE 'applied' END AS outcome,
       CASE WHEN outcome <> 'applied' THEN 0
            WHEN kind = 'set_delivery_quantity'
                THEN (SELECT count(*) FROM supplies_details WHERE product_id = c.product_id)
            WHEN kind <> 'delete_staff_sales' THEN (SELECT count(*) FROM products WHERE product_id = c.product_id)
            WHEN row_number() OVER (PARTITION BY kind, person_id ORDER BY change_id) > 1 THEN 0
            ELSE (SELECT count(*) FROM sells_details WHERE emp_person_id = c.person_id) END
FROM (SELECT DISTINCT * FROM change_log) c
WHERE kind IN ('set_size', 'set_price', 'set_delivery_quantity', 'delete_staff_sales')
