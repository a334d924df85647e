-- The cells of the chart datasets, over the readable extracts.
WITH transfers AS MATERIALIZED ${load_sales},
records(name, position, record) AS (
    SELECT 'chart_price_by_type', row_number() OVER (), to_json(t) FROM ${chart_price_by_type} t
    UNION ALL
    SELECT 'trimmed_price_histogram', row_number() OVER (), to_json(t) FROM ${trimmed_price_histogram} t
    UNION ALL
    SELECT 'trimmed_price_stats', row_number() OVER (), to_json(t) FROM ${trimmed_price_stats} t
    UNION ALL
    SELECT 'chart_monthly_trend', row_number() OVER (), to_json(t) FROM ${chart_monthly_trend} t
    UNION ALL
    SELECT 'chart_district_extremes', row_number() OVER (), to_json(t) FROM ${chart_district_extremes} t
    UNION ALL
    SELECT 'chart_tenure_price', row_number() OVER (), to_json(t) FROM ${chart_tenure_price} t
    UNION ALL
    SELECT 'chart_leasehold_share', row_number() OVER (), to_json(t) FROM ${chart_leasehold_share} t
    UNION ALL
    SELECT 'chart_new_build_premium', row_number() OVER (), to_json(t) FROM ${chart_new_build_premium} t
)
SELECT name AS dataset, * EXCLUDE (name) FROM ${cells}
