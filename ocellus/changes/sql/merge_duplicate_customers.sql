WITH RECURSIVE mergeable AS (
    SELECT person_id FROM persons WHERE is_customer EXCEPT SELECT emp_person_id FROM employees
), pairs AS (
    SELECT person_a, person_b
    FROM (${ocellus.analytics.duplicate_person_candidates})
    WHERE same_street AND person_a IN (FROM mergeable) AND person_b IN (FROM mergeable)
), steps AS (
    FROM pairs UNION SELECT person_b, person_a FROM pairs
), reach(person_id, other) AS (
    FROM steps UNION SELECT person_id, person_b FROM reach JOIN steps ON other = person_a
), survivors AS (
    SELECT min(other) AS survivor_id, list(other ORDER BY other) AS ids
    FROM reach
    GROUP BY person_id
    HAVING person_id = min(other)
), bought AS (${ocellus.changes.current_purchases})
SELECT survivor_id, ids[2:] AS merged_ids,
       (SELECT count(DISTINCT phone) FROM (SELECT person_id, unnest(contacts).phone AS phone FROM persons)
        WHERE person_id IN ids) AS phones,
       (SELECT count(DISTINCT product_id) FROM product_links WHERE link = 'buys' AND person_id IN ids) AS buys_links,
       (SELECT count(DISTINCT (product_id, buy_date)) FROM bought WHERE cust_person_id IN ids) AS purchases,
       (SELECT count(*) FROM prescriptions WHERE cust_person_id IN ids) AS prescription_count,
       (SELECT coalesce(sum(quantity), 0)::BIGINT FROM bought WHERE cust_person_id IN ids) AS units,
       (SELECT coalesce(sum(total_sale_value), 0) FROM bought WHERE cust_person_id IN ids) AS billed
FROM survivors
