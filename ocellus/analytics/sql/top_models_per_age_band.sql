WITH aged AS (
    SELECT model, cust_person_id, quantity, year(buy_date) - year(dob) AS years,
           years - (dob + to_years(years::INT) > buy_date)::INT AS age
    FROM buys_details JOIN products USING (product_id) JOIN persons ON person_id = cust_person_id
    WHERE is_customer AND dob <= buy_date AND model IS NOT NULL
), models AS (
    SELECT (age // 10 * 10)::INT AS age_band, model,
           coalesce(sum(quantity), 0)::BIGINT AS units, count(DISTINCT cust_person_id) AS buyers
    FROM aged
    GROUP BY ALL
)
SELECT age_band, row_number() OVER (PARTITION BY age_band ORDER BY units DESC, model)::INT AS model_rank,
       model, units, buyers
FROM models
QUALIFY model_rank <= 3
