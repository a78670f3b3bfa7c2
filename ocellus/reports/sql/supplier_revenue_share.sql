WITH credited AS (
    SELECT supplier_id, name, sum(quantity * price) AS supplier_revenue, sum(supplier_revenue) OVER () AS everything
    FROM (SELECT DISTINCT supplier_id, product_id FROM product_links WHERE link = 'supplies')
    JOIN suppliers USING (supplier_id)
    JOIN products USING (product_id)
    JOIN buys_details USING (product_id)
    GROUP BY supplier_id, name
)
SELECT supplier_id, name, supplier_revenue,
       round(((supplier_revenue * 10000000)::HUGEINT // nullif(everything * 100, 0)::HUGEINT)::BIGINT * 0.001, 2)
           AS pct_of_total
FROM credited
UNION ALL SELECT 0, 'No data', 0, 0 WHERE NOT EXISTS (FROM credited)
ORDER BY supplier_revenue DESC NULLS FIRST, supplier_id
LIMIT 5
