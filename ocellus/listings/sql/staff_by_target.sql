SELECT emp_person_id, position, sales_target FROM employees
ORDER BY sales_target DESC NULLS FIRST, emp_person_id
