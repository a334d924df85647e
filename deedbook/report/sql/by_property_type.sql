-- Volume, mean and median price of each property type.
SELECT property_type, property_type_label, count(*) AS count,
    round_even(avg(price) * 100, 0) / 100 AS avg_price, median(price::DOUBLE) AS median_price
FROM ${sales}
GROUP BY ALL
ORDER BY count DESC, property_type NULLS FIRST
