SELECT DISTINCT prescription_id, product_id, buy_date, cust_person_id, (buy_date - issue_date)::INT AS days_after
FROM prescriptions JOIN buys_details USING (cust_person_id)
WHERE days_after BETWEEN 0 AND 30
