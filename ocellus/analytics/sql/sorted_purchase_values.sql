SELECT year(buy_date) || '-Q' || quarter(buy_date) AS quarter_label, category,
       count(*) AS value_count, list_sort(list(total_sale_value)) AS sorted_values
FROM buys_details JOIN products USING (product_id)
WHERE total_sale_value IS NOT NULL
GROUP BY ALL
