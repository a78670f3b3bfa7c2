SELECT cust_person_id, coalesce(sum(total_sale_value), 0) AS billed
FROM buys_details
GROUP BY cust_person_id
QUALIFY billed * count(*) OVER () > 3 * sum(billed) OVER ()
