-- Status of every listed sample slot: state flag, else task state, else
-- sample state.
WITH active AS (
    SELECT * FROM req_task
    WHERE life_cycle_state IN ('released', 'completed')
      AND (deleted IS NULL OR deleted <> 'Y')
      AND (task_name IS NULL OR NOT starts_with(upper(task_name), 'OV_BATCH'))
), executions AS (
    SELECT DISTINCT upper(parent_id) AS execution_id FROM pex_proc_elem_exec WHERE parent_id IS NOT NULL
), dashed AS (
    SELECT execution_id,
           lower(substr(execution_id, 1, 8) || '-' || substr(execution_id, 9, 4) || '-' || substr(execution_id, 13, 4)
                 || '-' || substr(execution_id, 17, 4) || '-' || substr(execution_id, 21, 12)) AS uuid
    FROM executions
), linked AS (
    SELECT d.execution_id, t.id AS task_row_id, t.task_id, t.life_cycle_state AS task_state,
           CASE WHEN regexp_matches(t.sample_list, '^\s*$') THEN NULL ELSE t.sample_list END AS sample_list
    FROM active t JOIN dashed d ON contains(t.work_item, d.uuid)
), sized AS (
    SELECT *, CAST(length(sample_list) - length(replace(sample_list, ',', '')) + 1 AS INTEGER) AS list_length
    FROM linked
), offsets AS (
    SELECT *, COALESCE(SUM(COALESCE(list_length, 0)) OVER (
               PARTITION BY execution_id ORDER BY task_id, task_row_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS list_offset,
           regexp_extract_all(sample_list, '[^,]+') AS toks
    FROM sized WHERE sample_list IS NOT NULL
), exploded AS (
    SELECT execution_id, task_row_id, task_id, task_state, list_offset, list_length,
           CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS item_index, unnest(toks) AS token
    FROM offsets
), slots AS (
    SELECT execution_id, task_row_id, task_id, task_state, item_index,
           CAST(list_offset + item_index AS INTEGER) AS global_index, token, list_length
    FROM exploded
), steps AS (
    SELECT id AS step_id, upper(parent_id) AS execution_id, item_states
    FROM pex_proc_elem_exec
    WHERE item_states IS NOT NULL AND item_states <> '' AND upper(parent_id) IN (SELECT execution_id FROM linked)
), cells AS (
    SELECT s.execution_id, s.item_states, v.item_index,
           coalesce(CASE WHEN regexp_matches(v.value_text, '^\s*$') THEN NULL ELSE v.value_text END,
                    CASE WHEN regexp_matches(v.value_string, '^\s*$') THEN NULL ELSE v.value_string END,
                    CASE WHEN regexp_matches(v.value_numeric_text, '^\s*$') THEN NULL ELSE v.value_numeric_text END,
                    CASE WHEN v.value_numeric IS NULL THEN NULL
                         WHEN contains(CAST(v.value_numeric AS VARCHAR), '.')
                         THEN regexp_replace(regexp_replace(CAST(v.value_numeric AS VARCHAR), '0+$', ''), '\.$', '')
                         ELSE CAST(v.value_numeric AS VARCHAR) END) AS cell_text
    FROM cor_parameter_value v
    JOIN pex_proc_elem_exec_param p ON p.id = v.parent_identity
    JOIN steps s ON s.step_id = p.parent_id
    WHERE v.value_key = 'A' AND v.item_index IS NOT NULL
), chars AS (
    SELECT c.execution_id, sm.sample_id,
           CASE WHEN c.item_index >= 0 AND c.item_index < length(c.item_states) THEN substr(c.item_states, c.item_index + 1, 1) END AS ch
    FROM cells c JOIN sam_sample sm ON sm.name = c.cell_text
), flags AS (
    SELECT execution_id, sample_id,
           CASE WHEN bool_or(ch = 'X') THEN 'abandoned' WHEN bool_or(ch = 'D') THEN 'completed' END AS flag
    FROM chars GROUP BY execution_id, sample_id
)
SELECT s.execution_id, s.task_row_id, s.item_index, sm.sample_id, coalesce(f.flag, s.task_state, sm.life_cycle_state) AS status
FROM slots s JOIN sam_sample sm ON sm.sample_id = s.token
LEFT JOIN flags f ON f.execution_id = s.execution_id AND f.sample_id = sm.sample_id
