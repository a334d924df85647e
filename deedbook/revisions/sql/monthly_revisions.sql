-- Monthly volume and median price before and after the newer issue.
SELECT year(date_of_transfer)::INT AS year, month(date_of_transfer)::INT AS month,
    count(*) FILTER (is_old) AS old_count, count(*) FILTER (NOT is_old) AS new_count,
    new_count - old_count AS count_change,
    median(price::DOUBLE) FILTER (is_old) AS old_median, median(price::DOUBLE) FILTER (NOT is_old) AS new_median,
    (new_median - old_median) / nullif(old_median, 0) * 100 AS median_change_pct
FROM (SELECT true AS is_old, * FROM ${reissued_history} UNION ALL SELECT false, * FROM reissued_transfers)
WHERE date_of_transfer IS NOT NULL
GROUP BY 1, 2
