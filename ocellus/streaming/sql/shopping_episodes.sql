WITH gaps AS (
    SELECT *, buy_date - lag(buy_date) OVER (PARTITION BY cust_person_id ORDER BY buy_date) AS gap FROM buys_details
), numbered AS (
    SELECT *, count(*) FILTER (gap > 14) OVER (PARTITION BY cust_person_id ORDER BY buy_date) AS episode FROM gaps
)
SELECT cust_person_id, min(buy_date) AS first_date, max(buy_date) AS last_date, count(*) AS purchases,
       coalesce(sum(total_sale_value), 0) AS billed
FROM numbered
GROUP BY cust_person_id, episode
