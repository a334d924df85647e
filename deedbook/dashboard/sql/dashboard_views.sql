-- The cells of the eight views.
WITH records(name, position, record) AS (
    SELECT 'dash_by_property_type', row_number() OVER (), to_json(t) FROM ${dash_by_property_type} t
    UNION ALL
    SELECT 'dash_price_distribution', row_number() OVER (), to_json(t) FROM ${dash_price_distribution} t
    UNION ALL
    SELECT 'dash_monthly_trend', row_number() OVER (), to_json(t) FROM ${dash_monthly_trend} t
    UNION ALL
    SELECT 'dash_district_most_expensive', row_number() OVER (), to_json(t) FROM ${dash_district_most_expensive} t
    UNION ALL
    SELECT 'dash_district_least_expensive', row_number() OVER (), to_json(t) FROM ${dash_district_least_expensive} t
    UNION ALL
    SELECT 'dash_tenure', row_number() OVER (), to_json(t) FROM ${dash_tenure} t
    UNION ALL
    SELECT 'dash_leasehold_share', row_number() OVER (), to_json(t) FROM ${dash_leasehold_share} t
    UNION ALL
    SELECT 'dash_new_build_premium', row_number() OVER (), to_json(t) FROM ${dash_new_build_premium} t
)
SELECT name AS view_name, * EXCLUDE (name) FROM ${cells}
