WITH eyes AS (
    SELECT *, unnest(['left', 'right']) AS eye, unnest([left_details, right_details]) AS details
    FROM prescriptions
    WHERE cust_person_id IS NOT NULL AND issue_date IS NOT NULL
), readings AS (
    SELECT prescription_id, eye, cust_person_id, issue_date,
           nullif(regexp_extract(details, '[Ss][Pp][Hh] *([+-]?\d\d?\.\d\d)', 1), '')::DECIMAL(7, 3) AS sphere,
           coalesce(nullif(regexp_extract(details, '[Cc][Yy][Ll] *([+-]?\d\d?\.\d\d)', 1), ''), '0')::DECIMAL(7, 3)
               AS cylinder,
           (sphere + cylinder * 0.5)::DECIMAL(7, 3) AS equivalent
    FROM eyes
    WHERE sphere IS NOT NULL
)
SELECT * EXCLUDE (issue_date), (issue_date - lag(issue_date) OVER in_turn)::INT AS days_since,
       equivalent - lag(equivalent) OVER in_turn AS equivalent_change
FROM readings
WINDOW in_turn AS (PARTITION BY cust_person_id, eye ORDER BY issue_date, prescription_id)
