WITH earning AS (
    SELECT product_id, sum(quantity * price) AS revenue
    FROM buys_details JOIN products USING (product_id)
    GROUP BY ALL
    HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER best AS revenue_rank,
           sum(revenue) OVER best AS so_far, sum(revenue) OVER () AS everything
    FROM earning
    WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, revenue_rank, so_far / everything AS cumulative_share,
       CASE WHEN (so_far - revenue) * 100 < everything * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < everything * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
