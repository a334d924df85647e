-- Each district's volume and median over the trailing twelve months.
SELECT DISTINCT district, year(date_of_transfer)::INT AS year, month(date_of_transfer)::INT AS month,
    count(*) OVER (PARTITION BY district, date_trunc('month', date_of_transfer)) AS month_count,
    count(*) OVER twelve_months AS trailing_count,
    median(price::DOUBLE) OVER twelve_months AS trailing_median
FROM transfers
WHERE date_of_transfer IS NOT NULL
WINDOW twelve_months AS (
    PARTITION BY district
    ORDER BY year(date_of_transfer) * 12 + month(date_of_transfer)
    RANGE BETWEEN 11 PRECEDING AND CURRENT ROW
)
