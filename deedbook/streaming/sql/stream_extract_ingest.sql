SELECT * EXCLUDE (file_name, problem) FROM ${extract_sales} WHERE problem IS NULL
