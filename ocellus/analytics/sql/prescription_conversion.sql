WITH credits AS (
    SELECT DISTINCT ON (sale) prescription_id, buy_date - issue_date AS days, total_sale_value
    FROM (SELECT *, row_number() OVER () AS sale FROM buys_details WHERE quantity > 0)
    JOIN prescriptions USING (cust_person_id)
    WHERE days BETWEEN 0 AND 30
    ORDER BY issue_date DESC, prescription_id DESC
), converted AS (
    SELECT prescription_id, min(days) AS days, sum(total_sale_value) AS value FROM credits GROUP BY ALL
)
SELECT opti_emp_person_id, count(*) AS prescription_count, count(days) AS converted,
       count(days) / count(*) AS conversion_rate, avg(days) AS mean_days_to_buy, coalesce(sum(value), 0) AS billed
FROM prescriptions LEFT JOIN converted USING (prescription_id)
WHERE cust_person_id IS NOT NULL AND issue_date IS NOT NULL
GROUP BY opti_emp_person_id
