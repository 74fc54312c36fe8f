-- Hand-entered results with the sample at their position in their own
-- task's list, per linked execution, with plan and unit.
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
), params AS (
    SELECT id, task_id, display_name FROM cor_parameter
    WHERE display_name IS NOT NULL AND NOT regexp_matches(display_name, '^\s*$') AND display_name <> 'Sample'
      AND value_type IS NOT NULL AND value_type <> 'Vocabulary'
), mv AS (
    SELECT DISTINCT v.id AS value_id, p.task_id AS task_row_id, v.item_index, p.display_name AS characteristic,
           v.value_string, CASE WHEN regexp_matches(v.value_text, '^\s*$') THEN NULL ELSE v.value_text END AS value_text,
           v.unit, v.last_updated
    FROM cor_parameter_value v JOIN params p ON p.id = v.parent_identity
    WHERE v.value_key = 'A' AND v.value_string IS NOT NULL AND NOT regexp_matches(v.value_string, '^\s*$')
), ws AS (
    SELECT '73840F1B83DA70EA34D29339C8C018E6' AS workspace_id
), scoped AS (
    SELECT s.id, s.sample_id FROM sam_sample s LEFT JOIN sam_sample m ON m.id = s.master_sample_id
    WHERE s.workspace_id = (SELECT workspace_id FROM ws) AND (m.sample_id IS NULL OR m.sample_id <> 'planned')
), tasks AS (
    SELECT t.id, t.task_id, r.runset_id FROM req_task t LEFT JOIN req_runset r ON r.id = t.runset_id
)
SELECT mv.value_id, sc.sample_id, tk.runset_id, tk.task_id, mv.characteristic, mv.value_string AS result,
       mv.value_text AS formatted_result, mv.last_updated AS result_entered, u.description AS uom
FROM mv
JOIN slots s ON s.task_row_id = mv.task_row_id AND s.item_index = mv.item_index
JOIN scoped sc ON sc.sample_id = s.token
JOIN tasks tk ON tk.id = mv.task_row_id
LEFT JOIN cor_unit u ON u.id = mv.unit
