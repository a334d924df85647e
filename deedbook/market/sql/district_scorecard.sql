-- The report's measures for each district with at least 15 sales.
SELECT *,
    if(median_price IS NULL, NULL, rank() OVER (PARTITION BY county ORDER BY median_price DESC NULLS LAST))::INT
        AS rank_in_county
FROM (
    SELECT county, district, count(*) AS count, median(price::DOUBLE) AS median_price,
        count(*) FILTER (duration = 'L') / count(*) * 100 AS leasehold_pct,
        (avg(price) FILTER (new_build = 'Y') / nullif(avg(price) FILTER (new_build = 'N'), 0) - 1) * 100
            AS new_build_premium_pct,
        count(*) FILTER (is_outlier) / count(*) * 100 AS outlier_pct
    FROM ${iqr_outlier_flags}
    GROUP BY county, district
    HAVING count(*) >= 15
)
