SELECT cust_person_id, product_id, buy_date, if(lower(trim(status, ' ')) = 'expired', NULL, warr_no) AS warr_no,
       payment_method, total_sale_value, quantity
FROM buys_details LEFT JOIN warranties USING (warr_no)
