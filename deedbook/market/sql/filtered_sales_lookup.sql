-- The sales that match each saved filter.
SELECT filter_id, count(is_sale) AS count, min(price) AS price_min, max(price) AS price_max,
    round_even(avg(price) * 100, 0) / 100 AS avg_price
FROM saved_filters wanted LEFT JOIN (SELECT *, true AS is_sale FROM ${sales}) sale
    ON (wanted.property_type IS NULL OR wanted.property_type = sale.property_type)
    AND (wanted.district IS NULL OR wanted.district = sale.district)
    AND (wanted.county IS NULL OR wanted.county = sale.county)
    AND (wanted.postcode_area IS NULL OR wanted.postcode_area = sale.postcode_area)
    AND (date_from IS NULL OR date_of_transfer::DATE >= date_from)
    AND (date_to IS NULL OR date_of_transfer::DATE <= date_to)
GROUP BY filter_id
