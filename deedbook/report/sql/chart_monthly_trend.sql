-- Monthly volume and median price, with their labels.
SELECT month, strftime(make_date(2000, month, 1), '%b') AS month_name, count, median_price,
    '£' || format('{:,}', round_even(median_price, 0)::HUGEINT) AS median_label
FROM ${monthly_trend}
ORDER BY month NULLS FIRST
