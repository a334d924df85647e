-- The leasehold share of each property type.
SELECT property_type_label, count(*) AS total, count(*) FILTER (duration = 'L') AS leasehold_count,
    round_even(leasehold_count / total * 100 * 10, 0) / 10 AS leasehold_pct
FROM ${sales}
GROUP BY property_type_label
ORDER BY leasehold_pct DESC, property_type_label NULLS FIRST
