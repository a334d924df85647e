-- The cells of the three lists and of the summary.
WITH records(name, position, record) AS (
    SELECT 'insights_by_district', row_number() OVER (), to_json(t) FROM ${export_district_csv} t
    UNION ALL
    SELECT 'insights_postcode_area', row_number() OVER (), to_json(t) FROM ${export_postcode_area_csv} t
    UNION ALL
    SELECT 'insights_outliers', row_number() OVER (), to_json(t) FROM ${export_extreme_sales_csv} t
)
SELECT name AS section, * EXCLUDE (name) FROM ${cells}
UNION ALL
SELECT * FROM ${export_summary_json}
