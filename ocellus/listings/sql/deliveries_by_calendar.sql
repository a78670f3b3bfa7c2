SELECT year(supply_date)::INT AS year, quarter(supply_date)::INT AS quarter, month(supply_date)::INT AS month,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM supplies_details
GROUP BY ALL
