SELECT side, position, lists.district, count, lists.avg_price
FROM (
    SELECT 'most' AS side, * FROM ${dash_district_most_expensive}
    UNION ALL
    SELECT 'least', * FROM ${dash_district_least_expensive}
) lists
JOIN ${residential_districts} districts ON lists.district IS NOT DISTINCT FROM districts.district
