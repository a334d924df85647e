-- The sales of the files in which every line can be read.
SELECT * EXCLUDE (file_name, problem)
FROM ${extract_sales}
QUALIFY count(*) FILTER (problem <> 'code') OVER (PARTITION BY file_name) = 0
