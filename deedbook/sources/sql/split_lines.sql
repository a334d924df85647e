-- Each non-empty extract line, whether it is well formed, and its fields without their quotes.
SELECT line_id, file_name, line,
    regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){16}') AS well_formed,
    list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), nullif(field, ''))
    ) AS fields
FROM extract_lines
WHERE line <> ''
