WITH terms AS (
    SELECT *, regexp_extract(period, '[0-9]+') AS digits,
           buy_date + to_months(if(length(digits) BETWEEN 1 AND 4, digits, NULL)::INT) AS ends
    FROM (${ocellus.analytics.started_warranties}) LEFT JOIN products USING (product_id)
), months AS (
    SELECT unnest(generate_series(DATE '2022-01-01', DATE '2027-12-01', INTERVAL 1 MONTH))::DATE AS month_start
)
SELECT month_start, brand, count(*) AS in_force, coalesce(sum(refund_amt), 0) AS refund_exposure
FROM terms JOIN months ON month_start >= buy_date AND month_start < ends
GROUP BY ALL
