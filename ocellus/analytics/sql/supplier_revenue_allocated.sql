WITH revenue AS (
    SELECT product_id, coalesce(sum(quantity * price), 0) AS revenue
    FROM buys_details JOIN products USING (product_id)
    GROUP BY ALL
), shares AS (
    SELECT product_id, supplier_id, sum(quantity) / sum(sum(quantity)) OVER product AS share,
           count(*) OVER product AS sources
    FROM supplies_details
    WHERE quantity > 0
    GROUP BY product_id, supplier_id
    WINDOW product AS (PARTITION BY product_id)
)
SELECT supplier_id, name, count(*) AS product_count,
       sum(revenue * coalesce(share, 1)) AS allocated_revenue,
       coalesce(sum(revenue) FILTER (coalesce(sources, 1) = 1), 0) AS sole_source_revenue
FROM revenue LEFT JOIN shares USING (product_id) LEFT JOIN suppliers USING (supplier_id)
GROUP BY supplier_id, name
