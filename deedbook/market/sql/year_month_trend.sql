-- Every month, with changes from the previous one that has sales and from a year earlier.
WITH months AS (
    SELECT year(date_of_transfer)::INT AS year, month(date_of_transfer)::INT AS month, count(*) AS count,
        round_even(avg(price) * 100, 0) / 100 AS avg_price, median(price::DOUBLE) AS median_price
    FROM transfers
    WHERE date_of_transfer IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, lag(avg_price) OVER earlier AS last_avg, lag(median_price) OVER earlier AS last_median,
        (SELECT median_price FROM months past WHERE past.year = months.year - 1 AND past.month = months.month)
            AS year_ago
    FROM months
    WINDOW earlier AS (ORDER BY year, month)
)
SELECT year, month, count, avg_price, median_price,
    round_even((avg_price - last_avg) / nullif(last_avg, 0) * 100 * 100, 0) / 100 AS avg_price_mom_pct_change,
    round_even((median_price - last_median) / nullif(last_median, 0) * 100 * 100, 0) / 100
        AS median_price_mom_pct_change,
    round_even((median_price - year_ago) / nullif(year_ago, 0) * 100 * 100, 0) / 100 AS median_price_yoy_pct_change
FROM compared
ORDER BY year, month
