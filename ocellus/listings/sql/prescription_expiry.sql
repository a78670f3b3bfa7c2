SELECT prescription_id, cust_person_id, issue_date, (issue_date + INTERVAL 24 MONTH)::DATE AS expires_on
FROM prescriptions
