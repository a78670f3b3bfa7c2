WITH requested AS (
    SELECT DISTINCT kind[8:] AS link, if(link = 'supplies', supplier_id, person_id) AS party_id, product_id
    FROM change_log
    WHERE kind IN ('delete_buys', 'delete_sells', 'delete_supplies') AND party_id IS NOT NULL AND product_id IS NOT NULL
), links AS (
    SELECT link, if(link = 'supplies', supplier_id, person_id) AS party_id, product_id, count(*) AS links
    FROM product_links
    GROUP BY ALL
), details (link, party_id, product_id, quantity, counted) AS (
    SELECT 'buys', cust_person_id, product_id, quantity, true FROM buys_details
    UNION ALL SELECT 'sells', emp_person_id, product_id, quantity, true FROM sells_details
    UNION ALL SELECT 'supplies', supplier_id, product_id, quantity, true FROM supplies_details
)
SELECT link, party_id, product_id, coalesce(max(links), 0) AS links_deleted, count(counted) AS details_deleted,
       coalesce(sum(quantity), 0)::BIGINT AS units_deleted
FROM requested
LEFT JOIN (FROM links LEFT JOIN details USING (link, party_id, product_id)) USING (link, party_id, product_id)
GROUP BY ALL
