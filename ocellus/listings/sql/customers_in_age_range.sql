SELECT person_id AS cust_person_id, f_name, l_name, date_sub('year', dob, DATE '2025-01-15')::INT AS age
FROM persons
WHERE is_customer AND age BETWEEN 30 AND 40
