-- The dearest sales followed by the cheapest.
SELECT row_number() OVER (ORDER BY part, position)::INT AS position, * EXCLUDE (part, position)
FROM (
    SELECT 1 AS part, * FROM ${most_expensive_sales}
    UNION ALL
    SELECT 2, * FROM ${cheapest_sales}
)
ORDER BY 1
