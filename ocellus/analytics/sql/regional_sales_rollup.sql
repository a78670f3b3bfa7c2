WITH regions AS (
    SELECT (grouping(state) + grouping(city))::INT AS level, state, city,
           count(DISTINCT person_id) AS customers, count(*) AS purchases, coalesce(sum(total_sale_value), 0) AS billed
    FROM buys_details JOIN persons ON person_id = cust_person_id AND is_customer
    GROUP BY ROLLUP (state, city)
    HAVING count(*) > 0
)
SELECT r.*, r.billed / nullif(parent.billed, 0) AS share_of_parent
FROM regions r
LEFT JOIN regions parent
    ON parent.level = r.level + 1 AND parent.state IS NOT DISTINCT FROM if(r.level = 0, r.state, NULL)
