FROM sells_details
WHERE NOT EXISTS (FROM change_log WHERE kind = 'delete_staff_sales' AND person_id = emp_person_id)
