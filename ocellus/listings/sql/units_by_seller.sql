SELECT emp_person_id, coalesce(sum(quantity), 0)::BIGINT AS units FROM sells_details GROUP BY ALL
