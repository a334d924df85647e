-- The 16 text fields of every well-formed line.
SELECT file_name,
    fields[1] AS transaction_id, fields[2] AS price, fields[3] AS date_of_transfer,
    fields[4] AS postcode, fields[5] AS property_type, fields[6] AS new_build,
    fields[7] AS duration, fields[8] AS paon, fields[9] AS saon, fields[10] AS street,
    fields[11] AS locality, fields[12] AS town, fields[13] AS district, fields[14] AS county,
    fields[15] AS ppd_category, fields[16] AS record_status
FROM ${split_lines}
WHERE well_formed
