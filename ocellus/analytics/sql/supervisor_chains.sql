WITH steps AS (
    SELECT s.*, e.emp_person_id IS NULL AS is_last
    FROM (${ocellus.analytics.superiors}) s LEFT JOIN employees e ON e.emp_person_id = next
)
SELECT member AS emp_person_id,
       CASE WHEN bool_or(next IS NULL) THEN 'top' WHEN bool_or(is_last) THEN 'broken' ELSE 'loop' END AS ending,
       max(superior) FILTER (is_last) AS top_person_id,
       if(bool_or(is_last), count(*) - 1, NULL)::INT AS depth,
       bool_or(next IS NOT DISTINCT FROM member) AS in_loop
FROM steps
GROUP BY member
