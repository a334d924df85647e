-- Each non-empty extract line as a sale, with its file and its problem, if any.
WITH records AS (
    SELECT file_name, problem,
        fields[1] AS transaction_id, price, date_of_transfer, fields[4] AS postcode,
        fields[5] AS property_type, fields[6] AS new_build, fields[7] AS duration, fields[8] AS paon,
        fields[9] AS saon, fields[10] AS street, fields[11] AS locality, fields[12] AS town,
        fields[13] AS district, fields[14] AS county, fields[15] AS ppd_category,
        fields[16] AS record_status
    FROM ${checked_lines}
)
SELECT file_name, problem, transaction_id, price, date_of_transfer, postcode,
    nullif(regexp_extract(postcode, '^[^\t-\r\x{85}\p{Z}]+'), '') AS postcode_area,
    property_type,
    CASE property_type
        WHEN 'D' THEN 'Detached' WHEN 'S' THEN 'Semi-detached' WHEN 'T' THEN 'Terraced'
        WHEN 'F' THEN 'Flat/Maisonette' WHEN 'O' THEN 'Other' ELSE property_type
    END AS property_type_label,
    new_build, duration, paon, saon, street, locality, town, district, county, ppd_category, record_status
FROM records
