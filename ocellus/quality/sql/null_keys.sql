SELECT row_no, table_name, column_name FROM (${ocellus.quality.raw_cells}) WHERE in_key AND value IS NULL
