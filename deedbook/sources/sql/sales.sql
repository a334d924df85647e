-- The history in the 18 columns of a sale.
SELECT transaction_id, price, date_of_transfer, postcode,
    nullif(regexp_extract(postcode, '^[^\t-\r\x{85}\p{Z}]+'), '') AS postcode_area,
    property_type,
    CASE property_type
        WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-detached' WHEN 'T' THEN 'Terraced'
        WHEN 'F' THEN 'Flat/Maisonette' WHEN 'O' THEN 'Other' ELSE property_type
    END AS property_type_label,
    new_build, duration, paon, saon, street, locality, town, district, county, ppd_category, record_status
FROM transfers
