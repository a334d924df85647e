-- The 20 dearest sales of every county and year, keeping ties.
SELECT county, year(date_of_transfer)::INT AS year,
    rank() OVER (PARTITION BY county, year(date_of_transfer) ORDER BY price DESC)::INT AS price_rank,
    transaction_id, price, date_of_transfer, postcode, property_type, district
FROM transfers
WHERE price IS NOT NULL AND date_of_transfer IS NOT NULL
QUALIFY price_rank <= 20
