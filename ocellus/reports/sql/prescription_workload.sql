WITH workload AS (
    SELECT emp_person_id AS opti_emp_person_id, opt_emp_id,
           (SELECT count(*) FROM prescriptions p WHERE p.opti_emp_person_id = emp_person_id) AS num_prescriptions
    FROM employees
    WHERE is_optometrist
)
SELECT *, (SELECT (200 * sum(num_prescriptions) + count(*)) // (2 * nullif(count(*), 0)) FROM workload)::BIGINT * 0.01
          AS avg_prescriptions_per_optometrist
FROM workload
UNION ALL SELECT 0, 'No data', 0, 0 WHERE NOT EXISTS (FROM workload)
ORDER BY num_prescriptions DESC, opti_emp_person_id
