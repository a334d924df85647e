-- The districts with at least 15 residential sales.
SELECT district, count(*) AS count, round(avg(price))::BIGINT AS avg_price
FROM transfers
WHERE property_type <> 'O'
GROUP BY district
HAVING count(*) >= 15
