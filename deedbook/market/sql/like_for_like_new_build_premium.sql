-- The new-build premium within postcode areas, by type and year.
WITH cells AS (
    SELECT property_type, year(date_of_transfer)::INT AS year, postcode_area,
        count(*) FILTER (new_build = 'Y') AS built, count(*) FILTER (new_build = 'N') AS resold,
        (avg(price) FILTER (new_build = 'Y') / avg(price) FILTER (new_build = 'N') - 1) * 100 AS premium
    FROM ${sales}
    WHERE price > 1000 AND date_of_transfer IS NOT NULL AND postcode_area IS NOT NULL
    GROUP BY ALL
)
SELECT property_type, year, count(*) AS cell_count, sum(built)::BIGINT AS new_build_count,
    sum(resold)::BIGINT AS existing_count, sum(premium * built) / sum(built) AS premium_pct
FROM cells
WHERE built > 0 AND resold > 0
GROUP BY ALL
