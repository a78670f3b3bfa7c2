SELECT person_id, f_name, l_name, if(dob = '1900-01-01' OR dob > '2025-01-15', NULL, dob) AS dob,
       gender, street, city, state, zip
FROM persons
