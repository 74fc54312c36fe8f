-- Samples with any result evidence, flagged by source.
WITH params AS (
    SELECT id, task_id FROM cor_parameter
    WHERE display_name IS NOT NULL AND NOT regexp_matches(display_name, '^\s*$') AND display_name <> 'Sample'
      AND value_type IS NOT NULL AND value_type <> 'Vocabulary'
), mv AS (
    SELECT DISTINCT v.id, p.task_id, v.item_index
    FROM cor_parameter_value v JOIN params p ON p.id = upper(v.parent_identity)
    WHERE v.value_key = 'A' AND v.value_string IS NOT NULL AND NOT regexp_matches(v.value_string, '^\s*$')
), toks AS (
    SELECT id, regexp_extract_all(sample_list, '[^,]+') AS t
    FROM req_task WHERE sample_list IS NOT NULL AND NOT regexp_matches(sample_list, '^\s*$')
), lists AS (
    SELECT id AS task_row_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS item_index, unnest(t) AS token FROM toks
), manual AS (
    SELECT DISTINCT sm.sample_id FROM mv JOIN lists l ON l.task_row_id = mv.task_id AND l.item_index = mv.item_index
    JOIN sam_sample sm ON sm.sample_id = l.token
), measured AS (
    SELECT DISTINCT sm.sample_id FROM res_measurementsample ms JOIN sam_sample sm ON sm.id = upper(ms.mapped_sample_id)
), packet AS (
    SELECT DISTINCT sample_id FROM (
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
), packet AS (
    SELECT DISTINCT p.parent_id AS step_id, v.item_index, COALESCE(v.group_index, 1) AS group_index
    FROM cor_parameter_value v JOIN pex_proc_elem_exec_param p ON p.id = v.parent_identity
    WHERE v.value_key = 'A' AND v.item_index IS NOT NULL AND p.type = 'Equipment'
), located AS (
    SELECT pk.*, upper(st.parent_id) AS execution_id
    FROM packet pk LEFT JOIN pex_proc_elem_exec st ON st.id = pk.step_id
)
SELECT l.step_id, l.item_index, l.group_index, l.execution_id, s.task_row_id, s.token, sm.sample_id
FROM located l
LEFT JOIN slots s ON s.execution_id = l.execution_id AND s.global_index = l.item_index
LEFT JOIN sam_sample sm ON sm.sample_id = s.token
    ) WHERE sample_id IS NOT NULL
), all_ids AS (
    SELECT sample_id FROM manual UNION SELECT sample_id FROM measured UNION SELECT sample_id FROM packet
)
SELECT a.sample_id, a.sample_id IN (SELECT sample_id FROM manual) AS manual,
       a.sample_id IN (SELECT sample_id FROM packet) AS packet,
       a.sample_id IN (SELECT sample_id FROM measured) AS measured
FROM all_ids a
