SELECT warr_no, buy_date, product_id, period, status, refund_amt
FROM buys_details JOIN warranties USING (warr_no)
QUALIFY row_number() OVER (PARTITION BY warr_no ORDER BY buy_date, product_id) = 1
