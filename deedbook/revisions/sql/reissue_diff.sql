-- The ids whose set of records differs between the history and the newer issue.
WITH old_sets AS (
    SELECT transaction_id, list_sort(list(DISTINCT t)) AS old, max(price) AS old_price
    FROM ${reissued_history} t
    GROUP BY transaction_id
), new_sets AS (
    SELECT transaction_id, list_sort(list(DISTINCT t)) AS new, max(price) AS new_price
    FROM reissued_transfers t
    GROUP BY transaction_id
)
SELECT transaction_id,
    CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change,
    CASE WHEN len(old) = 1 AND len(new) = 1 THEN concat_ws(',',
        if(old[1].price IS DISTINCT FROM new[1].price, 'price', NULL),
        if(old[1].date_of_transfer IS DISTINCT FROM new[1].date_of_transfer, 'date_of_transfer', NULL),
        if(old[1].postcode IS DISTINCT FROM new[1].postcode, 'postcode', NULL),
        if(old[1].property_type IS DISTINCT FROM new[1].property_type, 'property_type', NULL),
        if(old[1].new_build IS DISTINCT FROM new[1].new_build, 'new_build', NULL),
        if(old[1].duration IS DISTINCT FROM new[1].duration, 'duration', NULL),
        if(old[1].paon IS DISTINCT FROM new[1].paon, 'paon', NULL),
        if(old[1].saon IS DISTINCT FROM new[1].saon, 'saon', NULL),
        if(old[1].street IS DISTINCT FROM new[1].street, 'street', NULL),
        if(old[1].locality IS DISTINCT FROM new[1].locality, 'locality', NULL),
        if(old[1].town IS DISTINCT FROM new[1].town, 'town', NULL),
        if(old[1].district IS DISTINCT FROM new[1].district, 'district', NULL),
        if(old[1].county IS DISTINCT FROM new[1].county, 'county', NULL),
        if(old[1].ppd_category IS DISTINCT FROM new[1].ppd_category, 'ppd_category', NULL),
        if(old[1].record_status IS DISTINCT FROM new[1].record_status, 'record_status', NULL)
    ) END AS changed_fields,
    old_price, new_price
FROM old_sets FULL JOIN new_sets USING (transaction_id)
WHERE transaction_id IS NOT NULL AND old IS DISTINCT FROM new
