WITH members AS (
    SELECT emp_person_id AS member, coalesce(salary, 0) AS pay, coalesce(sum(quantity * price), 0) AS value
    FROM employees LEFT JOIN sells_details USING (emp_person_id) LEFT JOIN products USING (product_id)
    GROUP BY member, pay
)
SELECT superior AS emp_person_id, count(*) AS team_size, sum(pay) AS team_salary,
       sum(value) FILTER (member = superior) AS own_value, sum(value) AS team_value
FROM (${ocellus.analytics.superiors}) JOIN members USING (member)
GROUP BY superior
