-- Older status rule: each step's state character at the sample's position
-- in its own task list, reduced per execution, task and sample.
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
)
, listed AS (
    SELECT s.execution_id, s.task_row_id, s.item_index, sm.sample_id
    FROM slots s JOIN sam_sample sm ON sm.sample_id = s.token
), chars AS (
    SELECT l.execution_id, l.task_row_id, l.sample_id,
           CASE WHEN l.item_index < length(p.item_states) THEN substr(p.item_states, l.item_index + 1, 1) END AS ch
    FROM listed l LEFT JOIN pex_proc_elem_exec p
      ON upper(p.parent_id) = l.execution_id AND p.item_states IS NOT NULL AND p.item_states <> ''
)
SELECT execution_id, task_row_id, sample_id,
       CASE WHEN bool_or(ch = 'X') THEN 'abandoned' WHEN bool_or(ch = 'D') THEN 'completed' END AS status
FROM chars GROUP BY execution_id, task_row_id, sample_id
