-- The amended history by district and month.
SELECT district, year(date_of_transfer)::INT AS year, month(date_of_transfer)::INT AS month, count(*) AS count,
    round_even(avg(price) * 100, 0) / 100 AS avg_price, median(price::DOUBLE) AS median_price
FROM ${apply_sale_changes}
GROUP BY ALL
