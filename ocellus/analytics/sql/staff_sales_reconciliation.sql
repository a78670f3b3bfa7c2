WITH booked AS (
    SELECT product_id, date_sold AS sale_date, sum(coalesce(quantity, 0))::BIGINT AS staff_units
    FROM (SELECT DISTINCT ON (emp_person_id, product_id, date_sold) * FROM sells_details ORDER BY received_at DESC)
    GROUP BY ALL
), bought AS (
    SELECT product_id, buy_date AS sale_date, sum(coalesce(quantity, 0))::BIGINT AS customer_units
    FROM (${ocellus.changes.current_purchases})
    GROUP BY ALL
)
SELECT product_id, sale_date, staff_units, customer_units,
       coalesce(staff_units, 0) - coalesce(customer_units, 0) AS difference,
       CASE WHEN customer_units IS NULL THEN 'staff_only'
            WHEN staff_units IS NULL THEN 'customer_only'
            ELSE 'units_differ' END AS finding
FROM booked FULL JOIN bought USING (product_id, sale_date)
WHERE staff_units IS DISTINCT FROM customer_units
