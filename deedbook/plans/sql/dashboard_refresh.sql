-- The cells of the views over the loaded extracts, or over the history if every file is refused.
WITH reloaded AS MATERIALIZED (
    SELECT * FROM ${etl_sales}
    UNION ALL
    SELECT * FROM ${sales} WHERE NOT EXISTS (SELECT 1 FROM ${load_row_counts} WHERE accepted)
)
SELECT * FROM (WITH transfers AS (SELECT * FROM reloaded) SELECT * FROM ${dashboard_views})
