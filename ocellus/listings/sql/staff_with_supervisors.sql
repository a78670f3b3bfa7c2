SELECT e.emp_person_id, e.emp_id, boss.emp_id AS supervisor_emp_id
FROM employees e LEFT JOIN employees boss ON boss.emp_person_id = e.supervisor_emp_person_id
