-- The residential sales up to the cap, in one row.
SELECT ${price_cap}::DOUBLE AS cap, count(*) AS count, avg(price) AS mean_price,
    median(price::DOUBLE) AS median_price
FROM transfers
WHERE property_type <> 'O' AND price <= ${price_cap}
