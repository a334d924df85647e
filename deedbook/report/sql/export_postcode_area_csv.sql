-- The dearest postcode areas followed by the cheapest.
SELECT row_number() OVER (ORDER BY part, position)::INT AS position, * EXCLUDE (part, position)
FROM (
    SELECT 1 AS part, * FROM ${postcode_area_most_expensive}
    UNION ALL
    SELECT 2, * FROM ${postcode_area_least_expensive}
)
ORDER BY 1
