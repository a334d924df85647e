-- The residential sales up to the cap, in 60 equal bins.
WITH kept AS (
    SELECT price::HUGEINT AS price, min(price) OVER ()::HUGEINT AS low, max(price) OVER ()::HUGEINT AS high
    FROM transfers
    WHERE property_type <> 'O' AND price <= ${price_cap}
), counted AS (
    SELECT if(low = high, 30, least((price - low) * 60 // (high - low), 59)) AS bin, count(*) AS count
    FROM kept
    GROUP BY ALL
), bins AS (
    SELECT unnest(range(60)) AS bin, low::DOUBLE - if(low = high, 0.5, 0) AS start,
        greatest(high - low, 1)::DOUBLE AS span
    FROM (SELECT DISTINCT low, high FROM kept)
)
SELECT bin::INT AS bin, start + bin * span / 60 AS bin_start, start + (bin + 1) * span / 60 AS bin_end,
    coalesce(count, 0) AS count
FROM bins LEFT JOIN counted USING (bin)
ORDER BY bin
