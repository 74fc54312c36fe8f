-- Value deliveries per plan: distinct value ids and the latest delivery time.
WITH v AS (
    SELECT DISTINCT id, upper(parent_identity) AS parent_identity, last_updated FROM cor_parameter_value
), executions AS (
    SELECT DISTINCT upper(parent_id) AS execution_id FROM pex_proc_elem_exec WHERE parent_id IS NOT NULL
), exec_plans AS (
    SELECT DISTINCT e.execution_id, t.runset_id AS plan_row_id
    FROM executions e JOIN req_task t ON contains(t.work_item, lower(substr(e.execution_id, 1, 8) || '-' || substr(e.execution_id, 9, 4) || '-'
                 || substr(e.execution_id, 13, 4) || '-' || substr(e.execution_id, 17, 4) || '-' || substr(e.execution_id, 21, 12)))
), reached AS (
    SELECT v.id, v.last_updated, t.runset_id AS plan_row_id
    FROM v JOIN cor_parameter p ON p.id = v.parent_identity JOIN req_task t ON t.id = p.task_id
    UNION ALL
    SELECT v.id, v.last_updated, x.plan_row_id
    FROM v JOIN pex_proc_elem_exec_param pp ON pp.id = v.parent_identity
    JOIN pex_proc_elem_exec st ON st.id = pp.parent_id JOIN exec_plans x ON x.execution_id = upper(st.parent_id)
)
SELECT r.runset_id, count(DISTINCT x.id) AS value_ids, max(x.last_updated) AS last_value_at
FROM reached x JOIN req_runset r ON r.id = x.plan_row_id
GROUP BY r.runset_id
