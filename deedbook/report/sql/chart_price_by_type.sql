-- The mean price of each property type, labelled with its number of sales.
SELECT property_type_label, round_even(avg(price) * 100, 0) / 100 AS avg_price,
    format('n={:,}', count(*)) AS count_label
FROM ${sales}
GROUP BY property_type, property_type_label
ORDER BY avg_price NULLS FIRST, property_type NULLS FIRST
