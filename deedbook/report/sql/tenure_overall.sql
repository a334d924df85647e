-- Volume and mean price of each tenure code.
SELECT duration, count(*) AS count, round_even(avg(price) * 100, 0) / 100 AS avg_price
FROM transfers
GROUP BY duration
ORDER BY duration NULLS FIRST
