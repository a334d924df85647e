-- Every sale with the fences of its property type.
WITH quartiles AS (
    SELECT property_type_label,
        list_sort(list(price), 'ASC', 'NULLS LAST')[floor((count(price) - 1) * 0.25 + 0.5)::BIGINT + 1]::DOUBLE AS q1,
        list_sort(list(price), 'ASC', 'NULLS LAST')[floor((count(price) - 1) * 0.75 + 0.5)::BIGINT + 1]::DOUBLE AS q3
    FROM ${sales}
    GROUP BY property_type_label
)
SELECT sales.*, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * iqr AS lower, q3 + 1.5 * iqr AS upper,
    price < lower OR price > upper AS is_outlier
FROM ${sales} sales JOIN quartiles ON sales.property_type_label IS NOT DISTINCT FROM quartiles.property_type_label
