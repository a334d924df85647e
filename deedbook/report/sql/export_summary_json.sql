-- The cells of the summary document.
WITH records(name, position, record) AS (
    SELECT 'core_stats', row_number() OVER (), to_json(t)
    FROM (SELECT * EXCLUDE (date_min, date_max), date_trunc('second', COLUMNS('^date_')) FROM ${core_stats}) t
    UNION ALL
    SELECT 'by_property_type', row_number() OVER (), to_json(t) FROM ${by_property_type} t
    UNION ALL
    SELECT 'by_county_most_expensive', row_number() OVER (), to_json(t) FROM ${county_most_expensive} t
    UNION ALL
    SELECT 'by_county_least_expensive', row_number() OVER (), to_json(t) FROM ${county_least_expensive} t
    UNION ALL
    SELECT 'freehold_vs_leasehold_overall', row_number() OVER (), to_json(t) FROM ${tenure_overall} t
    UNION ALL
    SELECT 'leasehold_share_by_property_type', row_number() OVER (), to_json(t) FROM ${leasehold_share} t
    UNION ALL
    SELECT 'monthly_trend', row_number() OVER (), to_json(t) FROM ${monthly_trend} t
    UNION ALL
    SELECT 'new_build_premium', row_number() OVER (), to_json(t) FROM ${new_build_premium} t
    UNION ALL
    SELECT 'iqr_outlier_counts_by_property_type', row_number() OVER (), to_json(t) FROM ${iqr_outlier_rates} t
    UNION ALL
    SELECT 'postcode_area_most_expensive', row_number() OVER (), to_json(t) FROM ${postcode_area_most_expensive} t
    UNION ALL
    SELECT 'postcode_area_least_expensive', row_number() OVER (), to_json(t) FROM ${postcode_area_least_expensive} t
)
SELECT name AS section, * EXCLUDE (name) FROM ${cells}
