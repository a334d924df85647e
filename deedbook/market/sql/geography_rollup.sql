-- Volume, mean and median at four levels of place.
SELECT
    CASE grouping(county, district, postcode_area)
        WHEN 0 THEN 'postcode_area' WHEN 1 THEN 'district' WHEN 3 THEN 'county' ELSE 'all'
    END AS level,
    county, district, postcode_area, count(*) AS count,
    round_even(avg(price) * 100, 0) / 100 AS avg_price, median(price::DOUBLE) AS median_price
FROM ${sales}
GROUP BY ROLLUP (county, district, postcode_area)
