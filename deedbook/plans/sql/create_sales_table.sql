-- The columns of the sales table, and how many rows fill each.
SELECT
    list_position([
        'transaction_id', 'price', 'date_of_transfer', 'postcode', 'postcode_area', 'property_type',
        'property_type_label', 'new_build', 'duration', 'paon', 'saon', 'street', 'locality',
        'town', 'district', 'county', 'ppd_category', 'record_status'
    ], column_name) AS position,
    column_name,
    CASE column_name WHEN 'price' THEN 'bigint' WHEN 'date_of_transfer' THEN 'timestamp_ntz' ELSE 'string' END
        AS data_type,
    true AS nullable,
    filled_rows
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM ${sales}) ON COLUMNS(*) INTO NAME column_name VALUE filled_rows)
