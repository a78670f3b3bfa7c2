WITH documents AS (
    SELECT if(quantity < 0, 'credit_note', 'invoice') AS doc_type, cust_person_id, buy_date,
           count(*) AS line_count,
           coalesce(sum(quantity * price::DECIMAL(20, 2)), 0) AS list_total,
           coalesce(sum(total_sale_value), 0) AS billed_total,
           bool_and(quantity IS NOT NULL AND price IS NOT NULL AND total_sale_value IS NOT NULL) AS all_known
    FROM (${ocellus.changes.current_purchases}) LEFT JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT doc_type, cust_person_id, buy_date,
       row_number() OVER (PARTITION BY doc_type, year(buy_date) ORDER BY buy_date, cust_person_id) AS doc_no,
       cust_id, line_count, list_total, billed_total, all_known AND person_id IS NOT NULL AS is_complete
FROM documents LEFT JOIN (FROM persons WHERE is_customer) ON person_id = cust_person_id
