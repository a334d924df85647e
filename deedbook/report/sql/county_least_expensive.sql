-- The 10 cheapest counties with at least 30 sales.
SELECT row_number() OVER (ORDER BY avg_price ASC NULLS FIRST, county NULLS FIRST)::INT AS position, *
FROM (
    SELECT county, count(*) AS count, round_even(avg(price) * 100, 0) / 100 AS avg_price
    FROM ${sales}
    GROUP BY county
    HAVING count(*) >= 30
)
ORDER BY position
LIMIT 10
