FROM buys_details
UNION ALL
SELECT person_id, product_id, buy_date, warr_no, payment_method, amount, quantity, changed_at
FROM (${ocellus.changes.judged_inserts})
WHERE kind = 'insert_purchase' AND outcome = 'applied'
