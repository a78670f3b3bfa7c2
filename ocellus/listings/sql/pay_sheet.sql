SELECT emp_person_id, coalesce(salary, 0) AS salary, coalesce(sales_target, 0) AS sales_target FROM employees
