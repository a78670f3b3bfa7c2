SELECT emp_person_id, hire_date, date_diff('month', hire_date, DATE '2025-01-15') + (15 - day(hire_date)) / 31 AS months
FROM employees
