-- Plan chosen for each measured sample: the newest plan created by the
-- measurement time, else the newest later plan; ties to the lowest task ID.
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
), plan_rows AS (
    SELECT t.id AS task_row_id, r.runset_id, r.date_created AS plan_created
    FROM req_task t JOIN req_runset r ON r.id = t.runset_id
    WHERE r.project_name IS NOT NULL AND NOT regexp_matches(r.project_name, '^\s*$')
      AND r.project_plan IS NOT NULL AND NOT regexp_matches(r.project_plan, '^\s*$')
), mrows AS (
    SELECT DISTINCT ms.id AS row_id, sm.sample_id, m.last_updated AS measured_at
    FROM res_measurementsample ms
    JOIN sam_sample sm ON sm.id = upper(ms.mapped_sample_id)
    JOIN res_measurement m ON m.id = upper(ms.measurement_id)
), cands AS (
    SELECT r.row_id, r.sample_id, p.runset_id, p.plan_created, s.task_id, s.task_row_id,
           CASE WHEN p.plan_created > coalesce(r.measured_at, localtimestamp) THEN 1 ELSE 0 END AS late
    FROM mrows r JOIN slots s ON s.token = r.sample_id JOIN plan_rows p ON p.task_row_id = s.task_row_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY late, plan_created DESC NULLS LAST, task_id NULLS LAST, task_row_id) AS rn
    FROM cands
)
SELECT row_id, sample_id, runset_id, plan_created, task_id FROM ranked WHERE rn = 1
