WITH starts AS (
    SELECT cust_person_id, date_trunc('month', min(buy_date)) AS cohort,
           count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM buys_details
    GROUP BY cust_person_id
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, buy_date)::INT AS months_since, cohort_size,
       count(DISTINCT cust_person_id) AS active_buyers, active_buyers / cohort_size AS retention,
       coalesce(sum(total_sale_value), 0) AS billed
FROM buys_details JOIN starts USING (cust_person_id)
GROUP BY cohort_month, months_since, cohort_size
