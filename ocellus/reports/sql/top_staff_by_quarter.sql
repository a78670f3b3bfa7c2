WITH totals AS (
    SELECT year(date_sold) || '-Q' || quarter(date_sold) AS quarter_label, emp_person_id,
           sum(quantity)::BIGINT AS total_qty, sum(quantity * price) AS total_value
    FROM sells_details JOIN products USING (product_id)
    GROUP BY ALL
), flagged AS (
    SELECT *,
           if(row_number() OVER by_qty <= 3, 'Top-3-by-qty', NULL) AS top_qty_flag,
           if(row_number() OVER by_value <= 3, 'Top-3-by-value', NULL) AS top_value_flag
    FROM totals
    WINDOW
        by_qty AS (PARTITION BY quarter_label
                   ORDER BY total_qty DESC NULLS FIRST, total_value DESC NULLS FIRST, emp_person_id),
        by_value AS (PARTITION BY quarter_label
                     ORDER BY total_value DESC NULLS FIRST, total_qty DESC NULLS FIRST, emp_person_id)
), result AS (
    SELECT quarter_label, emp_person_id, emp_id, total_qty, total_value, top_qty_flag, top_value_flag
    FROM flagged JOIN employees USING (emp_person_id)
    WHERE coalesce(top_qty_flag, top_value_flag) IS NOT NULL
)
FROM result
UNION ALL SELECT 'No data', NULL, 'No data', 0, 0, NULL, NULL WHERE NOT EXISTS (FROM result)
ORDER BY quarter_label, total_qty DESC NULLS FIRST, total_value DESC NULLS FIRST, emp_person_id
