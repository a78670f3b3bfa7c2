WITH keyed (table_name, key_text, others) AS (
    SELECT 'person_contact', person_id || '|' || entry.phone, [entry.email]
    FROM (SELECT person_id, unnest(contacts) AS entry FROM persons)
    UNION ALL
    SELECT link, if(link = 'supplies', supplier_id, person_id) || '|' || product_id, []
    FROM product_links WHERE link IN ('buys', 'sells', 'supplies')
    UNION ALL
    SELECT 'sells_details', concat_ws('|', emp_person_id, product_id, date_sold), [quantity::TEXT] FROM sells_details
    UNION ALL
    SELECT 'buys_details', concat_ws('|', cust_person_id, product_id, buy_date),
           [warr_no, payment_method, total_sale_value::TEXT, quantity::TEXT]
    FROM buys_details
    UNION ALL
    SELECT 'supplies_details', concat_ws('|', supplier_id, product_id, supply_date), [quantity::TEXT, unit_cost::TEXT]
    FROM supplies_details
)
SELECT table_name, key_text, count(*) AS row_count, count(DISTINCT others) AS variants
FROM keyed
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
