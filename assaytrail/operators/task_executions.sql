-- Tasks linked to every execution whose lower-case dashed UUID occurs in the
-- task's work item text.
WITH executions AS (
    SELECT DISTINCT upper(parent_id) AS execution_id FROM pex_proc_elem_exec WHERE parent_id IS NOT NULL
), dashed AS (
    SELECT execution_id,
           lower(substr(execution_id, 1, 8) || '-' || substr(execution_id, 9, 4) || '-' || substr(execution_id, 13, 4)
                 || '-' || substr(execution_id, 17, 4) || '-' || substr(execution_id, 21, 12)) AS uuid
    FROM executions
)
SELECT t.id AS task_row_id, t.task_id, d.execution_id
FROM req_task t JOIN dashed d ON contains(t.work_item, d.uuid)
