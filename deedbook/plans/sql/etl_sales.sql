-- The sales of the files in which every line can be stored.
SELECT * EXCLUDE (file_name, problem)
FROM ${extract_sales}
QUALIFY count(problem) OVER (PARTITION BY file_name) = 0
