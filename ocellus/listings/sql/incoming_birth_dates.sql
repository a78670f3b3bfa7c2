SELECT row_no, raw_value, if(problem IS NULL, value, NULL)::DATE AS dob
FROM (${ocellus.quality.raw_cells})
WHERE column_name = 'dob'
