-- Each year's district lists, with the positions of the year before.
WITH districts AS (
    SELECT year(date_of_transfer)::INT AS year, district, count(*) AS count,
        round_even(avg(price) * 100, 0) / 100 AS avg_price
    FROM transfers
    WHERE date_of_transfer IS NOT NULL
    GROUP BY 1, 2
    HAVING count(*) >= 15
), ranked AS (
    SELECT year, side,
        row_number() OVER (
            PARTITION BY year, side
            ORDER BY if(side = 'most', -avg_price, avg_price) NULLS FIRST, district NULLS FIRST
        )::INT AS position,
        district, count, avg_price
    FROM (SELECT *, unnest(['most', 'least']) AS side FROM districts)
)
SELECT ranked.*, past.position AS previous_position
FROM ranked LEFT JOIN ranked past
    ON past.year = ranked.year - 1 AND past.side = ranked.side AND past.district IS NOT DISTINCT FROM ranked.district
WHERE ranked.position <= 15
