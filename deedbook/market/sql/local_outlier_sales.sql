-- Sales outside the fences of their district, property type and year.
WITH eligible AS (
    SELECT transaction_id, date_of_transfer, price, district, property_type, year(date_of_transfer)::INT AS year
    FROM transfers
    WHERE price IS NOT NULL AND date_of_transfer IS NOT NULL
), quartiles AS (
    SELECT district, property_type, year, count(*) AS group_count,
        list_sort(list(price), 'ASC', 'NULLS LAST')[floor((count(price) - 1) * 0.25 + 0.5)::BIGINT + 1]::DOUBLE AS q1,
        list_sort(list(price), 'ASC', 'NULLS LAST')[floor((count(price) - 1) * 0.75 + 0.5)::BIGINT + 1]::DOUBLE AS q3
    FROM eligible
    GROUP BY district, property_type, year
)
SELECT sale.*, group_count, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
    if(price < lower, 'low', 'high') AS side
FROM eligible sale JOIN quartiles
    ON sale.district IS NOT DISTINCT FROM quartiles.district
    AND sale.property_type IS NOT DISTINCT FROM quartiles.property_type
    AND sale.year = quartiles.year
WHERE group_count >= 15 AND (price < lower OR price > upper)
