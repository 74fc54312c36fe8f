-- Each measurement row linked to the execution step its context URN names.
WITH steps AS (
    SELECT id AS step_id, upper(parent_id) AS execution_id,
           'urn:pexelement:' || lower(substr(id, 1, 8) || '-' || substr(id, 9, 4) || '-' || substr(id, 13, 4)
                 || '-' || substr(id, 17, 4) || '-' || substr(id, 21, 12)) AS urn
    FROM pex_proc_elem_exec
), rows AS (
    SELECT DISTINCT id, measurement_id, context FROM res_measurementsample
)
SELECT r.id AS row_id, r.measurement_id, s.step_id, s.execution_id
FROM rows r LEFT JOIN steps s ON s.urn = r.context
