WITH links AS (SELECT DISTINCT * FROM product_links WHERE link IN ('buys', 'sells', 'supplies'))
SELECT kind, product_id AS target_id, link, if(link = 'supplies', l.supplier_id, l.person_id) AS other_id
FROM change_log SEMI JOIN products USING (product_id) JOIN links l USING (product_id)
WHERE kind = 'delete_product'
UNION
SELECT kind, supplier_id, link, l.product_id
FROM change_log SEMI JOIN suppliers USING (supplier_id) JOIN links l USING (supplier_id)
WHERE kind = 'delete_supplier' AND link = 'supplies'
UNION
SELECT kind, person_id, link, l.product_id
FROM change_log JOIN persons USING (person_id) JOIN links l USING (person_id)
WHERE kind = 'delete_person'
  AND (link = 'buys' AND is_customer OR link = 'sells' AND person_id IN (SELECT emp_person_id FROM employees))
