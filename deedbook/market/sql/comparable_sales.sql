-- Each market sale with its five best candidates of the year before, found by pairing it with all of them.
WITH market AS MATERIALIZED (
    SELECT row_number() OVER () AS sale, *
    FROM (
        SELECT min(transaction_id) AS transaction_id, postcode, postcode_area, property_type, date_of_transfer, price,
            [postcode, paon, coalesce(saon, ''), coalesce(street, '')] AS address
        FROM ${sales}
        WHERE price > 1000 AND paon <> '' AND transaction_id IS NOT NULL AND date_of_transfer IS NOT NULL
            AND property_type IS NOT NULL AND postcode_area IS NOT NULL
        GROUP BY ALL
    )
)
SELECT own.transaction_id, own.postcode, own.property_type, own.date_of_transfer, own.price,
    CASE WHEN other.sale IS NOT NULL THEN row_number() OVER best_first END::INT AS position,
    other.transaction_id AS comparable_id, other.postcode AS comparable_postcode,
    other.date_of_transfer AS comparable_date, other.price AS comparable_price
FROM market own
LEFT JOIN market other
    ON other.postcode_area = own.postcode_area AND other.property_type = own.property_type
    AND other.address <> own.address AND own.date_of_transfer::DATE - other.date_of_transfer::DATE BETWEEN 1 AND 365
WINDOW best_first AS (
    PARTITION BY own.sale
    ORDER BY other.postcode <> own.postcode, other.date_of_transfer DESC, other.transaction_id, other.price,
        other.postcode
)
QUALIFY row_number() OVER best_first <= 5
