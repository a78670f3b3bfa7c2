SELECT product_id, coalesce(sum(quantity), 0)::BIGINT AS units FROM buys_details GROUP BY ALL
ORDER BY units DESC, product_id
LIMIT 10
