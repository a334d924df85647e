-- The cells of the report over the readable extracts.
WITH transfers AS MATERIALIZED ${load_sales}
SELECT * FROM ${report_cells}
