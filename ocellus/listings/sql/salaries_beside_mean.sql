SELECT emp_person_id, salary, round((avg(salary) OVER ())::DECIMAL(38, 8), 2) AS mean_salary FROM employees
