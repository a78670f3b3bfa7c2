SELECT row_no, table_name, column_name, problem, raw_value FROM (${ocellus.quality.raw_cells}) WHERE problem IS NOT NULL
