-- The prices of each county and type that are left once the fences remove nothing more.
WITH RECURSIVE trims AS (
    SELECT county, property_type, count(*) AS priced_count, list_sort(list(price)) AS prices, -1 AS rounds,
        NULL::DOUBLE AS lower, NULL::DOUBLE AS upper, false AS is_stable
    FROM transfers
    WHERE price IS NOT NULL
    GROUP BY county, property_type
    UNION ALL
    SELECT county, property_type, priced_count, list_filter(prices, lambda price: price BETWEEN low AND high),
        rounds + 1, low, high, prices[1] >= low AND prices[-1] <= high
    FROM (
        SELECT *,
            prices[floor((len(prices) - 1) * 0.25 + 0.5)::BIGINT + 1]::DOUBLE AS q1,
            prices[floor((len(prices) - 1) * 0.75 + 0.5)::BIGINT + 1]::DOUBLE AS q3,
            q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM trims
        WHERE NOT is_stable
    )
)
SELECT county, property_type, priced_count, len(prices) AS kept_count, rounds, lower, upper,
    list_avg(prices) AS avg_price
FROM trims
WHERE is_stable
