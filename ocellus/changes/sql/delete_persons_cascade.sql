WITH judged AS (
    SELECT DISTINCT person_id,
           CASE WHEN person_id NOT IN (SELECT person_id FROM persons) THEN 'unknown'
                WHEN person_id IN (
                    SELECT target_id FROM (${ocellus.changes.delete_blockers}) WHERE kind = 'delete_person'
                ) THEN 'blocked'
                ELSE 'deleted' END AS outcome
    FROM change_log
    WHERE kind = 'delete_person' AND person_id IS NOT NULL
), gone AS (
    SELECT person_id, contacts, is_customer, emp_person_id IS NOT NULL AS is_employee,
           coalesce(is_optometrist, false) AS is_optometrist
    FROM judged JOIN persons USING (person_id) LEFT JOIN employees ON emp_person_id = person_id
    WHERE outcome = 'deleted'
), kept_prescriptions AS (
    FROM prescriptions ANTI JOIN (FROM gone WHERE is_customer) ON person_id = cust_person_id
), kept_employees AS (
    FROM employees ANTI JOIN gone ON person_id = emp_person_id
)
SELECT person_id, outcome,
       coalesce(len(contacts), 0) AS contacts_deleted,
       coalesce(is_customer::BIGINT + is_employee::BIGINT + g.is_optometrist::BIGINT, 0) AS roles_deleted,
       (SELECT count(*) FROM prescriptions WHERE g.is_customer AND cust_person_id = g.person_id)
           AS prescriptions_deleted,
       (SELECT count(*) FROM kept_prescriptions WHERE g.is_optometrist AND opti_emp_person_id = g.person_id)
           AS prescriptions_cleared,
       (SELECT count(*) FROM kept_employees WHERE g.is_employee AND supervisor_emp_person_id = g.person_id)
           AS subordinates_cleared
FROM judged LEFT JOIN gone g USING (person_id)
