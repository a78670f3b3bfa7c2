SELECT supplier_id, name
FROM suppliers s
WHERE NOT EXISTS (
    SELECT product_id FROM products WHERE brand = 'Quorvane'
    EXCEPT
    SELECT product_id FROM product_links l WHERE link = 'supplies' AND l.supplier_id = s.supplier_id
)
