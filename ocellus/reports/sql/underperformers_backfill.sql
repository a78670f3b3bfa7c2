WITH totals AS (
    SELECT date_trunc('quarter', buy_date) AS start, product_id, sum(quantity)::BIGINT AS total_qty,
           avg(sum(quantity)) OVER (PARTITION BY start) AS mean
    FROM buys_details
    GROUP BY start, product_id
), weak AS (
    SELECT start, row_number() OVER (PARTITION BY start ORDER BY total_qty, product_id)::INT AS row_position,
           product_id, model, total_qty
    FROM totals JOIN products USING (product_id)
    WHERE total_qty < mean
    QUALIFY row_position <= 5
), quarters AS (
    SELECT unnest(generate_series(DATE '2021-10-01', DATE '2025-04-01', INTERVAL 3 MONTH)) AS start
)
SELECT year(start) || '-Q' || quarter(start) AS quarter_label, * EXCLUDE (start)
FROM (
    FROM weak SEMI JOIN quarters USING (start)
    UNION ALL SELECT start, 1, 0, 'No data', 0 FROM quarters ANTI JOIN weak USING (start)
)
