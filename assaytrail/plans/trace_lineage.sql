-- Each measurement row followed through measurement, context step and
-- execution to the number of linked tasks.
WITH rows AS (
    SELECT DISTINCT id, upper(measurement_id) AS measurement_id, upper(mapped_sample_id) AS mapped_sample_id, context
    FROM res_measurementsample
), steps AS (
    SELECT id AS step_id, upper(parent_id) AS execution_id,
           'urn:pexelement:' || lower(substr(id, 1, 8) || '-' || substr(id, 9, 4) || '-' || substr(id, 13, 4)
                 || '-' || substr(id, 17, 4) || '-' || substr(id, 21, 12)) AS urn
    FROM pex_proc_elem_exec
), executions AS (
    SELECT DISTINCT upper(parent_id) AS execution_id FROM pex_proc_elem_exec WHERE parent_id IS NOT NULL
), links AS (
    SELECT e.execution_id, count(*) AS n
    FROM executions e JOIN req_task t ON contains(t.work_item, lower(substr(e.execution_id, 1, 8) || '-' || substr(e.execution_id, 9, 4) || '-'
                 || substr(e.execution_id, 13, 4) || '-' || substr(e.execution_id, 17, 4) || '-' || substr(e.execution_id, 21, 12)))
    GROUP BY e.execution_id
)
SELECT r.id AS row_id, s.sample_id, m.id IS NOT NULL AS measurement_found, st.step_id, st.execution_id, coalesce(l.n, 0) AS linked_tasks
FROM rows r
LEFT JOIN sam_sample s ON s.id = r.mapped_sample_id
LEFT JOIN res_measurement m ON m.id = r.measurement_id
LEFT JOIN steps st ON st.urn = r.context
LEFT JOIN links l ON l.execution_id = st.execution_id
