-- The lines that have a problem.
SELECT line_id, file_name, problem, line FROM ${checked_lines} WHERE problem IS NOT NULL
