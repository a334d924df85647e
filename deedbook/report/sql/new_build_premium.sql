-- The new-build premium of each property type, from rounded means.
SELECT property_type_label,
    round_even(avg(price) FILTER (new_build = 'Y') * 100, 0) / 100 AS avg_price_new,
    round_even(avg(price) FILTER (new_build = 'N') * 100, 0) / 100 AS avg_price_old,
    count(*) FILTER (new_build = 'Y') AS new_build_count,
    count(*) FILTER (new_build = 'N') AS existing_count,
    round_even((avg_price_new - avg_price_old) / nullif(avg_price_old, 0) * 100 * 10, 0) / 10
        AS new_build_premium_pct
FROM ${sales}
GROUP BY property_type_label
ORDER BY new_build_premium_pct DESC NULLS FIRST, property_type_label NULLS FIRST
