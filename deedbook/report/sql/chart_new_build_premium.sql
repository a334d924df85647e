-- New-build premiums, smallest first.
SELECT property_type_label, new_build_premium_pct, new_build_premium_pct >= 0 AS is_premium
FROM ${new_build_premium}
ORDER BY new_build_premium_pct NULLS FIRST, property_type_label NULLS FIRST
