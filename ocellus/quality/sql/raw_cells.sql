-- Each column as name:limit, where a number limits text; the first key_size columns are the key.
WITH model (table_name, key_size, specs) AS (
    VALUES
        ('person', 1, 'person_id:id f_name:100 l_name:100 dob:date gender:10 street:255 city:100 state:100 zip:20'),
        ('supplier', 1, 'supplier_id:id name:255 email:255 phone:20'),
        ('product', 1, 'product_id:id model:100 brand:100 size_mm:50 price:money category:100 color:50 '
                       || 'material:100 lenstype:100'),
        ('warranty', 1, 'warr_no:100 period:100 status:50 coverage_details:text refund_amt:money'),
        ('person_contact', 2, 'person_id:id phone:20 email:255'),
        ('employee', 1, 'emp_person_id:id emp_id:50 position:100 salary:money hire_date:date sales_target:money '
                        || 'supervisor_emp_person_id:id'),
        ('customer', 1, 'cust_person_id:id cust_id:50'),
        ('optometrist', 1, 'opti_emp_person_id:id opt_emp_id:50 opt_id:50 license_no:100'),
        ('sells', 2, 'emp_person_id:id product_id:id'),
        ('buys', 2, 'cust_person_id:id product_id:id'),
        ('supplies', 2, 'supplier_id:id product_id:id'),
        ('sells_details', 3, 'emp_person_id:id product_id:id date_sold:date quantity:qty'),
        ('buys_details', 3, 'cust_person_id:id product_id:id buy_date:date warr_no:100 payment_method:50 '
                            || 'total_sale_value:money quantity:qty'),
        ('supplies_details', 3, 'supplier_id:id product_id:id supply_date:date quantity:qty unit_cost:money'),
        ('prescription', 1, 'prescription_id:id opti_emp_person_id:id cust_person_id:id issue_date:date '
                            || 'lens_type:100 left_details:100 right_details:100 opt_emp_id:50 opt_id:50')
), cells AS (
    SELECT row_no, model.table_name, unnest(string_split(specs, ' ')) AS spec, unnest(fields) AS raw_value,
           generate_subscripts(fields, 1) AS place, key_size
    FROM load_rows JOIN model ON model.table_name = lower(load_rows.table_name)
    WHERE len(fields) = len(string_split(specs, ' '))
)
SELECT row_no, table_name, split_part(spec, ':', 1) AS column_name, split_part(spec, ':', 2) AS kind,
       place, place <= key_size AS in_key, raw_value, nullif(raw_value, '') AS value,
       CASE WHEN value IS NULL THEN NULL
            WHEN kind = 'date' THEN
                if(regexp_full_match(value, '\d{4}-\d\d-\d\d') AND try_cast(value AS DATE) >= '0001-01-01',
                   NULL, 'not_a_date')
            WHEN kind NOT IN ('id', 'qty', 'money') THEN if(length(value) > try_cast(kind AS INT), 'too_long', NULL)
            WHEN NOT regexp_full_match(value, '[+-]?\d+(\.\d+)?') THEN 'not_a_number'
            WHEN coalesce(try_cast(regexp_extract(value, '0*(\d+(\.\d{1,3})?)', 1) AS DECIMAL(18, 3))
                          >= CASE kind WHEN 'id' THEN 9999999999.5 WHEN 'qty' THEN 99999.5 ELSE 99999999.995 END, true)
                THEN 'out_of_range' END AS problem
FROM cells
