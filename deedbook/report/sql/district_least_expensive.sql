-- The 15 cheapest districts with at least 15 sales.
SELECT row_number() OVER (ORDER BY avg_price ASC NULLS FIRST, district NULLS FIRST)::INT AS position, *
FROM (
    SELECT district, count(*) AS count, round_even(avg(price) * 100, 0) / 100 AS avg_price
    FROM ${sales}
    GROUP BY district
    HAVING count(*) >= 15
)
ORDER BY position
LIMIT 15
