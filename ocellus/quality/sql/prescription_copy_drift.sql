FROM (
    SELECT prescription_id, unnest(['opt_emp_id', 'opt_id']) AS column_name, opti_emp_person_id,
           unnest([p.opt_emp_id, p.opt_id]) AS copied_value, unnest([e.opt_emp_id, e.opt_id]) AS master_value
    FROM prescriptions p JOIN employees e ON emp_person_id = opti_emp_person_id AND is_optometrist
)
WHERE copied_value IS DISTINCT FROM master_value
