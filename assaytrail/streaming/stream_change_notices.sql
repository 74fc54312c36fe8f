-- How many changed rows of each kind reach each plan, and the latest of them.
WITH executions AS (
    SELECT DISTINCT upper(parent_id) AS execution_id FROM pex_proc_elem_exec WHERE parent_id IS NOT NULL
), dashed AS (
    SELECT execution_id,
           lower(substr(execution_id, 1, 8) || '-' || substr(execution_id, 9, 4) || '-' || substr(execution_id, 13, 4)
                 || '-' || substr(execution_id, 17, 4) || '-' || substr(execution_id, 21, 12)) AS dashed_id
    FROM executions
), exec_plans AS (
    SELECT DISTINCT d.execution_id, t.runset_id AS plan_row_id
    FROM req_task t JOIN dashed d ON contains(t.work_item, d.dashed_id)
), sample_plans AS (
    SELECT DISTINCT unnest(regexp_extract_all(sample_list, '[^,]+')) AS token, runset_id AS plan_row_id
    FROM req_task WHERE sample_list IS NOT NULL AND NOT regexp_matches(sample_list, '^\s*$')
), steps AS (
    SELECT id, upper(parent_id) AS execution_id, last_updated FROM pex_proc_elem_exec
), reached AS (
    SELECT 'plan' AS kind, id AS plan_row_id, id AS row_id, last_updated FROM req_runset
    UNION ALL SELECT 'task', runset_id, id, last_updated FROM req_task
    UNION ALL SELECT 'sample', p.plan_row_id, s.id, s.last_updated FROM sam_sample s JOIN sample_plans p ON p.token = s.sample_id
    UNION ALL SELECT 'manual', t.runset_id, c.id, c.last_updated FROM cor_parameter c JOIN req_task t ON t.id = c.task_id
    UNION ALL SELECT 'manual', t.runset_id, v.id, v.last_updated
              FROM cor_parameter_value v JOIN cor_parameter c ON c.id = v.parent_identity JOIN req_task t ON t.id = c.task_id
    UNION ALL SELECT 'instrument', e.plan_row_id, v.id, v.last_updated
              FROM cor_parameter_value v JOIN pex_proc_elem_exec_param p ON p.id = v.parent_identity
              JOIN steps s ON s.id = p.parent_id JOIN exec_plans e ON e.execution_id = s.execution_id
    UNION ALL SELECT 'step', e.plan_row_id, s.id, s.last_updated FROM steps s JOIN exec_plans e ON e.execution_id = s.execution_id
)
SELECT r.runset_id, x.kind, count(DISTINCT x.row_id) AS changes, max(x.last_updated) AS last_change_at
FROM reached x JOIN req_runset r ON r.id = x.plan_row_id
GROUP BY r.runset_id, x.kind
