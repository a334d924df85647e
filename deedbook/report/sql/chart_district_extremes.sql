-- Both district lists, each reversed.
SELECT row_number() OVER (ORDER BY side DESC, position DESC)::INT AS position, side, district, avg_price
FROM (
    SELECT 'most' AS side, * FROM ${district_most_expensive}
    UNION ALL
    SELECT 'least', * FROM ${district_least_expensive}
)
ORDER BY 1
