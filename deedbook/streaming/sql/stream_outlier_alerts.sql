WITH quartiles AS (
    SELECT property_type,
        list_sort(list(price))[floor((count(*) - 1) * 0.25 + 0.5)::BIGINT + 1]::DOUBLE AS q1,
        list_sort(list(price))[floor((count(*) - 1) * 0.75 + 0.5)::BIGINT + 1]::DOUBLE AS q3
    FROM transfers
    WHERE price IS NOT NULL
    GROUP BY property_type
), fences AS (
    SELECT property_type, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM quartiles
)
SELECT DISTINCT change_id, published_at, transaction_id, c.property_type, price, lower, upper,
    if(price < lower, 'low', 'high') AS side
FROM transfer_changes c JOIN fences f ON c.property_type IS NOT DISTINCT FROM f.property_type
WHERE record_status IN ('A', 'C') AND (price < lower OR price > upper)
