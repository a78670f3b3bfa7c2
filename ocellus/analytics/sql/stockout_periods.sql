WITH ledger AS (${ocellus.analytics.stock_ledger}),
calendar AS (
    SELECT product_id, unnest(generate_series(min(stock_date), DATE '2025-01-15', INTERVAL 1 DAY))::DATE AS stock_date
    FROM ledger
    GROUP BY product_id
), daily AS (
    SELECT product_id, stock_date, units_out,
           sum(units_in - units_out) OVER (PARTITION BY product_id ORDER BY stock_date) AS stock
    FROM calendar LEFT JOIN ledger USING (product_id, stock_date)
), empty_days AS (
    SELECT *, stock_date - row_number() OVER (PARTITION BY product_id ORDER BY stock_date)::INT AS run
    FROM daily
    WHERE stock <= 0
)
SELECT product_id, min(stock_date) AS start_date, max(stock_date) AS end_date, count(*)::INT AS days,
       min(stock)::BIGINT AS lowest_stock, coalesce(sum(units_out), 0)::BIGINT AS units_sold,
       end_date = '2025-01-15' AS ongoing
FROM empty_days
GROUP BY product_id, run
