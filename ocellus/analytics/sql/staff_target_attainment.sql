WITH sales AS (
    SELECT emp_person_id, date_sold, quantity * price AS value,
           sum(value) OVER (PARTITION BY emp_person_id ORDER BY date_sold) AS so_far
    FROM sells_details JOIN products USING (product_id)
    WHERE year(date_sold) = 2024
)
SELECT emp_person_id, supervisor_emp_person_id, sales_target, coalesce(sum(value), 0) AS sales_value,
       sales_value / sales_target AS attainment,
       min(date_sold) FILTER (so_far >= sales_target) AS reached_on,
       rank() OVER (PARTITION BY supervisor_emp_person_id ORDER BY sales_value DESC)::INT AS team_rank
FROM employees LEFT JOIN sales USING (emp_person_id)
WHERE sales_target > 0
GROUP BY emp_person_id, supervisor_emp_person_id, sales_target
