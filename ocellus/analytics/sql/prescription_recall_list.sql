WITH latest AS (
    SELECT DISTINCT ON (cust_person_id) cust_person_id, prescription_id, opti_emp_person_id, issue_date
    FROM prescriptions
    WHERE issue_date IS NOT NULL
    ORDER BY issue_date DESC, prescription_id DESC
)
SELECT latest.*, (DATE '2025-01-15' - issue_date)::INT AS days_since,
       [entry.phone FOR entry IN contacts IF regexp_matches(entry.phone, '[1-9]')][1] AS phone,
       [entry.email FOR entry IN contacts IF contains(entry.email, '@')][1] AS email
FROM latest JOIN persons ON person_id = cust_person_id AND is_customer
WHERE issue_date <= '2023-01-15'
