SELECT count(DISTINCT (cust_person_id, buy_date)) AS baskets,
       round((coalesce(sum(quantity), 0) / nullif(baskets, 0))::DECIMAL(38, 8), 2) AS mean_units,
       round((coalesce(sum(total_sale_value), 0) / nullif(baskets, 0))::DECIMAL(38, 8), 2) AS mean_billed
FROM buys_details
