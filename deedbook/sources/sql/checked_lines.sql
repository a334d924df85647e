-- Each non-empty extract line with its typed price and date, and the first problem it has.
SELECT *,
    CASE
        WHEN NOT well_formed THEN 'shape'
        WHEN fields[2] <> '' AND price IS NULL THEN 'price'
        WHEN fields[3] <> '' AND date_of_transfer IS NULL THEN 'date'
        WHEN greatest(len(fields[5]), len(fields[6]), len(fields[7]), len(fields[15]), len(fields[16])) > 1 THEN 'code'
    END AS problem
FROM (
    SELECT *,
        if(regexp_full_match(fields[2], '[+-]?[0-9]+'), try_cast(fields[2] AS BIGINT), NULL) AS price,
        if(
            regexp_full_match(fields[3], '\d{4}-\d\d-\d\d \d\d:\d\d') AND fields[3] >= '0001',
            try_strptime(fields[3], '%Y-%m-%d %H:%M'),
            NULL
        ) AS date_of_transfer
    FROM ${split_lines}
)
