WITH links AS (
    SELECT link, product_id, if(link = 'supplies', supplier_id, person_id) AS party_id, party
    FROM product_links
    JOIN (VALUES ('buys', 'customer'), ('sells', 'employee'), ('supplies', 'supplier')) kinds (link, party) USING (link)
), present (parent_table, key_text) AS (
    SELECT 'warranty', warr_no FROM warranties
    UNION ALL SELECT 'person', person_id FROM persons
    UNION ALL SELECT 'customer', person_id FROM persons WHERE is_customer
    UNION ALL SELECT 'employee', emp_person_id FROM employees
    UNION ALL SELECT 'optometrist', emp_person_id FROM employees WHERE is_optometrist
    UNION ALL SELECT 'product', product_id FROM products
    UNION ALL SELECT 'supplier', supplier_id FROM suppliers
    UNION ALL SELECT link, party_id || '|' || product_id FROM links
),
-- Contacts, customers and optometrists are exported inside their parents, so they always have one.
wanted (child_table, parent_table, key_text) AS (
    SELECT 'buys_details', 'warranty', warr_no FROM buys_details
    UNION ALL SELECT 'employee', 'person', emp_person_id FROM employees
    UNION ALL SELECT 'employee', 'employee', supervisor_emp_person_id FROM employees
    UNION ALL SELECT link, party, party_id FROM links
    UNION ALL SELECT link, 'product', product_id FROM links
    UNION ALL SELECT 'buys_details', 'buys', cust_person_id || '|' || product_id FROM buys_details
    UNION ALL SELECT 'sells_details', 'sells', emp_person_id || '|' || product_id FROM sells_details
    UNION ALL SELECT 'supplies_details', 'supplies', supplier_id || '|' || product_id FROM supplies_details
    UNION ALL SELECT 'prescription', 'optometrist', opti_emp_person_id FROM prescriptions
    UNION ALL SELECT 'prescription', 'customer', cust_person_id FROM prescriptions
)
SELECT *, count(*) AS row_count
FROM wanted ANTI JOIN present USING (parent_table, key_text)
WHERE key_text IS NOT NULL
GROUP BY ALL
