SELECT a.property_type_label, a.count, a.avg_price, leasehold_count, leasehold_pct, avg_new, avg_existing, premium_pct
FROM ${dash_by_property_type} a
JOIN ${dash_leasehold_share} b ON a.property_type_label IS NOT DISTINCT FROM b.property_type_label
JOIN ${dash_new_build_premium} c ON a.property_type_label IS NOT DISTINCT FROM c.property_type_label
