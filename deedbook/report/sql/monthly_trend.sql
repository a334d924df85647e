-- Each month of the year, with changes from the previous one that has sales.
WITH months AS (
    SELECT month(date_of_transfer)::INT AS month, count(*) AS count,
        round_even(avg(price) * 100, 0) / 100 AS avg_price, median(price::DOUBLE) AS median_price
    FROM transfers
    GROUP BY ALL
), compared AS (
    SELECT *, lag(avg_price) OVER earlier AS last_avg, lag(median_price) OVER earlier AS last_median
    FROM months
    WINDOW earlier AS (ORDER BY month NULLS FIRST)
)
SELECT month, count, avg_price, median_price,
    round_even((avg_price - last_avg) / nullif(last_avg, 0) * 100 * 100, 0) / 100 AS avg_price_mom_pct_change,
    round_even((median_price - last_median) / nullif(last_median, 0) * 100 * 100, 0) / 100
        AS median_price_mom_pct_change
FROM compared
ORDER BY month NULLS FIRST
