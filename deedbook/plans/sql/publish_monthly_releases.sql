-- The cells of the views and of the report, over the history after all changes.
WITH merged AS MATERIALIZED ${apply_sale_changes}
SELECT * FROM (
    WITH transfers AS (SELECT * FROM merged)
    SELECT * FROM ${report_cells}
    UNION ALL
    SELECT * FROM ${dashboard_views}
)
