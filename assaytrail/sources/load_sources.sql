-- What was read from each source table: rows, distinct first-column values,
-- rows beyond the distinct whole rows, and rows with a null first column.
SELECT 'req_runset' AS table_name, count(*) AS rows_read, count(DISTINCT id) AS distinct_first,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM req_runset)) AS repeated_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_first
FROM req_runset
UNION ALL
SELECT 'req_task' AS table_name, count(*) AS rows_read, count(DISTINCT id) AS distinct_first,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM req_task)) AS repeated_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_first
FROM req_task
UNION ALL
SELECT 'sam_sample' AS table_name, count(*) AS rows_read, count(DISTINCT id) AS distinct_first,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sam_sample)) AS repeated_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_first
FROM sam_sample
UNION ALL
SELECT 'pex_proc_elem_exec' AS table_name, count(*) AS rows_read, count(DISTINCT id) AS distinct_first,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pex_proc_elem_exec)) AS repeated_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_first
FROM pex_proc_elem_exec
UNION ALL
SELECT 'pex_proc_elem_exec_param' AS table_name, count(*) AS rows_read, count(DISTINCT id) AS distinct_first,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pex_proc_elem_exec_param)) AS repeated_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_first
FROM pex_proc_elem_exec_param
UNION ALL
SELECT 'cor_parameter' AS table_name, count(*) AS rows_read, count(DISTINCT id) AS distinct_first,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cor_parameter)) AS repeated_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_first
FROM cor_parameter
UNION ALL
SELECT 'cor_parameter_value' AS table_name, count(*) AS rows_read, count(DISTINCT id) AS distinct_first,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cor_parameter_value)) AS repeated_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_first
FROM cor_parameter_value
UNION ALL
SELECT 'cor_unit' AS table_name, count(*) AS rows_read, count(DISTINCT id) AS distinct_first,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cor_unit)) AS repeated_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_first
FROM cor_unit
UNION ALL
SELECT 'cor_property_value' AS table_name, count(*) AS rows_read, count(DISTINCT object_identity_id) AS distinct_first,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cor_property_value)) AS repeated_rows,
       count(*) FILTER (WHERE object_identity_id IS NULL) AS null_first
FROM cor_property_value
UNION ALL
SELECT 'res_measurement' AS table_name, count(*) AS rows_read, count(DISTINCT id) AS distinct_first,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM res_measurement)) AS repeated_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_first
FROM res_measurement
UNION ALL
SELECT 'res_measurementsample' AS table_name, count(*) AS rows_read, count(DISTINCT id) AS distinct_first,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM res_measurementsample)) AS repeated_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_first
FROM res_measurementsample
UNION ALL
SELECT 'file_content' AS table_name, count(*) AS rows_read, count(DISTINCT id) AS distinct_first,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM file_content)) AS repeated_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_first
FROM file_content
