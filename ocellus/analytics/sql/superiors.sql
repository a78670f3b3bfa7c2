WITH RECURSIVE superiors AS (
    SELECT emp_person_id AS member, emp_person_id AS superior, supervisor_emp_person_id AS next FROM employees
    UNION
    SELECT member, emp_person_id, supervisor_emp_person_id FROM superiors JOIN employees ON emp_person_id = next
)
FROM superiors
