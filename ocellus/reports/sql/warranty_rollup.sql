WITH covered AS (
    SELECT year(buy_date) || ' Q' || quarter(buy_date) AS year_quarter, status,
           regexp_extract(period, '[0-9]+') AS digits,
           if(length(digits) BETWEEN 1 AND 9, digits, NULL)::BIGINT AS months
    FROM buys_details JOIN warranties USING (warr_no)
), result AS (
    SELECT year_quarter, status, count(*) AS warranty_count,
           ((200 * sum(months) + count(months)) // (2 * nullif(count(months), 0)))::BIGINT * 0.01
               AS avg_warranty_months,
           grouping(status) AS level
    FROM covered
    GROUP BY ROLLUP (year_quarter, status)
    HAVING count(*) > 0
)
SELECT * EXCLUDE (level)
FROM (FROM result UNION ALL SELECT 'No data', 'No data', 0, 0, 0 WHERE NOT EXISTS (FROM result))
ORDER BY year_quarter NULLS FIRST, status NULLS LAST, level
