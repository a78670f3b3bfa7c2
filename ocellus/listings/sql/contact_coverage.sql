SELECT person_id,
       coalesce(list_count([entry.phone FOR entry IN contacts]), 0) AS phones,
       coalesce(list_count([entry.email FOR entry IN contacts]), 0) AS emails
FROM persons
