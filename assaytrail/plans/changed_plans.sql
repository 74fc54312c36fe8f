-- Plans whose report rows must be recomputed after changes since the mark
-- (2026-01-01 00:00) minus ten minutes, traced through six kinds of change.
WITH bound AS (SELECT TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 10 MINUTE AS t),
executions AS (
    SELECT DISTINCT upper(parent_id) AS execution_id FROM pex_proc_elem_exec WHERE parent_id IS NOT NULL
), exec_tasks AS (
    SELECT e.execution_id, t.runset_id AS plan_row_id
    FROM executions e JOIN req_task t ON contains(t.work_item, lower(substr(e.execution_id, 1, 8) || '-' || substr(e.execution_id, 9, 4) || '-'
                 || substr(e.execution_id, 13, 4) || '-' || substr(e.execution_id, 17, 4) || '-' || substr(e.execution_id, 21, 12)))
), toks AS (
    SELECT runset_id AS plan_row_id, unnest(regexp_extract_all(sample_list, '[^,]+')) AS token
    FROM req_task WHERE sample_list IS NOT NULL AND NOT regexp_matches(sample_list, '^\s*$')
), vals AS (
    SELECT DISTINCT upper(parent_identity) AS parent_identity FROM cor_parameter_value, bound WHERE last_updated >= bound.t
), reached AS (
    SELECT id AS plan_row_id FROM req_runset, bound WHERE last_updated >= bound.t
    UNION ALL
    SELECT runset_id FROM req_task, bound WHERE last_updated >= bound.t
    UNION ALL
    SELECT k.plan_row_id FROM sam_sample s, bound JOIN toks k ON k.token = s.sample_id WHERE s.last_updated >= bound.t
    UNION ALL
    SELECT t.runset_id FROM vals v JOIN cor_parameter p ON p.id = v.parent_identity JOIN req_task t ON t.id = p.task_id
    UNION ALL
    SELECT t.runset_id FROM cor_parameter p, bound JOIN req_task t ON t.id = p.task_id WHERE p.last_updated >= bound.t
    UNION ALL
    SELECT x.plan_row_id FROM vals v JOIN pex_proc_elem_exec_param pp ON pp.id = v.parent_identity
    JOIN pex_proc_elem_exec st ON st.id = pp.parent_id JOIN exec_tasks x ON x.execution_id = upper(st.parent_id)
    UNION ALL
    SELECT x.plan_row_id FROM pex_proc_elem_exec st, bound JOIN exec_tasks x ON x.execution_id = upper(st.parent_id)
    WHERE st.last_updated >= bound.t
)
SELECT DISTINCT r.runset_id FROM reached x JOIN req_runset r ON r.id = x.plan_row_id
