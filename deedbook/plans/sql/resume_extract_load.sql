-- What each file adds to the table when the first half is finished in one run and the rest in another.
SELECT file_name, accepted,
    if(row_number() OVER (ORDER BY file_name) <= count(*) OVER () // 2, 1, 2) AS finished_in_run,
    rows_stored, if(accepted, coalesce(price_sum, 0), 0)::BIGINT AS price_sum
FROM ${load_row_counts}
LEFT JOIN (SELECT file_name, sum(price) AS price_sum FROM ${checked_lines} GROUP BY ALL) USING (file_name)
