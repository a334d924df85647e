-- Rows read and rows stored for each file.
SELECT lines.file_name, count(checked.line_id) AS rows_read, count(problem) AS bad_lines,
    bad_lines = 0 AS accepted, if(bad_lines = 0, rows_read, 0) AS rows_stored
FROM extract_lines lines LEFT JOIN ${checked_lines} checked USING (line_id)
GROUP BY lines.file_name
