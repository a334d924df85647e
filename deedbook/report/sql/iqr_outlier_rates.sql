-- The share of outliers within each property type.
SELECT property_type_label, count(*) AS total, count(*) FILTER (is_outlier) AS outlier_count,
    round_even(outlier_count / total * 100 * 100, 0) / 100 AS outlier_pct
FROM ${iqr_outlier_flags}
GROUP BY property_type_label
ORDER BY outlier_pct DESC, property_type_label NULLS FIRST
