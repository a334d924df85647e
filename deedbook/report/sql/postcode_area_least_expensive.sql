-- The 15 cheapest postcode areas with at least 15 sales.
SELECT row_number() OVER (ORDER BY avg_price ASC NULLS FIRST, postcode_area NULLS FIRST)::INT AS position, *
FROM (
    SELECT postcode_area, count(*) AS count, round_even(avg(price) * 100, 0) / 100 AS avg_price
    FROM ${sales}
    GROUP BY postcode_area
    HAVING count(*) >= 15
)
ORDER BY position
LIMIT 15
