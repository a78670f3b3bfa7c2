WITH measures AS (
    SELECT cust_person_id, (DATE '2025-01-15' - max(buy_date))::INT AS recency_days,
           count(DISTINCT buy_date) AS visits, coalesce(sum(total_sale_value), 0) AS billed
    FROM buys_details JOIN persons ON person_id = cust_person_id AND is_customer
    WHERE buy_date < '2025-01-15'
    GROUP BY ALL
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY visits) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY billed) - 1) // count(*) OVER ())::INT AS m_score
FROM measures
