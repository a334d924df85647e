-- Null, different, empty, padded and unknown values of each column.
WITH cells AS (
    SELECT column_name, value, is_sale, column_name NOT IN ('price', 'date_of_transfer') AS is_text,
        CASE column_name
            WHEN 'property_type' THEN ['D', 'S', 'T', 'F', 'O']
            WHEN 'new_build' THEN ['Y', 'N']
            WHEN 'duration' THEN ['F', 'L']
        END AS known
    -- The extra row of nulls gives each column its row even when there are no sales.
    FROM (SELECT COLUMNS(*)::VARCHAR, true AS is_sale FROM transfers UNION ALL BY NAME SELECT NULL AS is_sale)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_sale)))
)
SELECT column_name, count(is_sale) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
    if(is_text, count(*) FILTER (value = ''), NULL) AS empty_count,
    if(is_text, count(*) FILTER (value LIKE ' %' OR value LIKE '% '), NULL) AS padded_count,
    if(is_text, max(len(value)), NULL)::INT AS max_length,
    if(known IS NULL, NULL, count(*) FILTER (NOT list_contains(known, value))) AS unknown_count
FROM cells
GROUP BY column_name, is_text, known
