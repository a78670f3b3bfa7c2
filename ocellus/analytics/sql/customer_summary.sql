WITH buying AS (
    SELECT cust_person_id, count(*) AS purchases, sum(total_sale_value) AS billed,
           min(buy_date) AS first_purchase, max(buy_date) AS last_purchase,
           count(DISTINCT warr_no) FILTER (status = 'Active') AS active_warranties
    FROM buys_details LEFT JOIN warranties USING (warr_no)
    GROUP BY ALL
), favourites AS (
    SELECT DISTINCT ON (cust_person_id) cust_person_id, brand AS favourite_brand
    FROM buys_details JOIN products USING (product_id)
    WHERE brand IS NOT NULL
    GROUP BY cust_person_id, brand
    ORDER BY count(*) DESC, brand
), tested AS (
    SELECT cust_person_id, count(*) AS prescription_count, max(issue_date) AS last_prescription
    FROM prescriptions
    GROUP BY ALL
)
SELECT cust_person_id, coalesce(purchases, 0) AS purchases, coalesce(billed, 0) AS billed, first_purchase,
       last_purchase, favourite_brand, coalesce(active_warranties, 0) AS active_warranties,
       coalesce(prescription_count, 0) AS prescription_count, last_prescription
FROM (SELECT person_id AS cust_person_id FROM persons WHERE is_customer)
LEFT JOIN buying USING (cust_person_id)
LEFT JOIN favourites USING (cust_person_id)
LEFT JOIN tested USING (cust_person_id)
