SELECT product_id, size_mm,
       try_cast(if(regexp_full_match(size_mm, '\d+( ?mm)?'), rtrim(size_mm, ' m'), NULL) AS INT) AS millimetres
FROM products
