-- The 20 cheapest sales above 1,000 pounds.
SELECT
    row_number() OVER (
        ORDER BY price ASC NULLS FIRST, transaction_id NULLS FIRST, date_of_transfer NULLS FIRST,
            postcode NULLS FIRST, property_type_label NULLS FIRST, new_build NULLS FIRST, duration NULLS FIRST,
            town NULLS FIRST, district NULLS FIRST, county NULLS FIRST
    )::INT AS position,
    price, date_of_transfer, postcode, property_type_label, new_build, duration, town, district, county
FROM ${sales}
WHERE price > 1000
ORDER BY position
LIMIT 20
