SELECT date_trunc('quarter', date_sold)::DATE AS quarter_start, count(DISTINCT emp_person_id) AS sellers
FROM sells_details
GROUP BY ALL
