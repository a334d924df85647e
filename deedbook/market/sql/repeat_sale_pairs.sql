-- Each market sale beside the previous one at its address.
WITH sales AS (
    SELECT postcode, paon, coalesce(saon, '') AS saon, coalesce(street, '') AS street, date_of_transfer, price,
        min(county) AS county
    FROM transfers
    WHERE price > 1000 AND date_of_transfer IS NOT NULL AND postcode <> '' AND paon <> ''
    GROUP BY ALL
)
SELECT postcode, paon, saon, street, row_number() OVER address::INT AS sale_number, county,
    lag(date_of_transfer) OVER address AS previous_date, lag(price) OVER address AS previous_price,
    date_of_transfer, price, (date_of_transfer::DATE - previous_date::DATE)::INT AS days_held,
    (price - previous_price) / previous_price * 100 AS price_change_pct
FROM sales
WINDOW address AS (PARTITION BY postcode, paon, saon, street ORDER BY date_of_transfer, price)
QUALIFY sale_number > 1
