-- For each day and price, the most surprising count of addresses that are at least so dear for their market.
WITH levelled AS (
    SELECT *, log2(price) - avg(log2(price)) OVER (PARTITION BY postcode_area, property_type) AS doublings
    FROM ${sales}
    WHERE price > 1000
), coincidences AS (
    SELECT date_of_transfer::DATE AS sale_date, price, step, count(DISTINCT (postcode, paon, saon, street)) AS lot_count
    FROM levelled, range(9) steps(step)
    WHERE ppd_category = 'B' AND date_of_transfer IS NOT NULL AND (step = 0 OR round(2 * doublings, 6) >= step)
    GROUP BY ALL
), judged AS (
    SELECT *,
        sum(lot_count) OVER (PARTITION BY price, step) * sum(lot_count) FILTER (step = 0) OVER (PARTITION BY sale_date)
            / sum(lot_count) FILTER (step = 0) OVER () AS expected_lots
    FROM coincidences
), scored AS (
    SELECT *, lot_count * ln(lot_count / expected_lots) - lot_count + expected_lots AS surprise FROM judged
)
SELECT sale_date, price, lot_count, expected_lots, price / lot_count AS price_per_lot
FROM scored
WHERE lot_count > greatest(expected_lots, 1) AND surprise >= 15
QUALIFY row_number() OVER (PARTITION BY sale_date, price ORDER BY surprise DESC) = 1
