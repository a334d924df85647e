-- One row per value of the JSON objects in `records(name, position, record)`, which the including query defines.
SELECT name, position::INT AS position, key AS field,
    if(type IN ('VARCHAR', 'BOOLEAN'), value ->> '$', NULL) AS text_value,
    if(type IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(value AS DOUBLE), NULL) AS number_value
FROM records, json_each(record)
WHERE key <> 'position'
