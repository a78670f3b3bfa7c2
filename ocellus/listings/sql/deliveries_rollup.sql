SELECT supplier_id, year, (grouping(supplier_id) + grouping(year))::INT AS level,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM (SELECT *, year(supply_date)::INT AS year FROM supplies_details)
GROUP BY ROLLUP (supplier_id, year)
HAVING count(*) > 0
