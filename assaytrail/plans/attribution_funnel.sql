-- For every sample, whether it has an instrument reading, the stages of
-- attribution that it passes, and the first one at which it is lost.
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
), 
v AS (
    SELECT parent_identity, item_index, COALESCE(group_index, 1) AS group_index,
           CASE WHEN regexp_matches(value_numeric_text, '^\s*$') THEN NULL ELSE value_numeric_text END AS value_numeric_text,
           value_numeric, unit, last_updated
    FROM cor_parameter_value
    WHERE value_key = 'A' AND parent_identity IN (SELECT id FROM pex_proc_elem_exec_param)
), cells AS (
    SELECT parent_identity, item_index, group_index, max(value_numeric_text) AS value_numeric_text,
           max(value_numeric) AS value_numeric, max(unit) AS unit, max(last_updated) AS last_updated
    FROM v GROUP BY parent_identity, item_index, group_index
), names AS (
    SELECT parent_identity,
           max(CASE WHEN value_type = 'Equipment' AND NOT regexp_matches(value_string, '^\s*$') THEN value_string END) AS raw_name
    FROM cor_parameter_value WHERE value_key = 'AE' GROUP BY parent_identity
), cand AS (
    SELECT p.parent_id AS step_id, c.item_index, c.group_index, p.source_position, lower(trim(n.raw_name)) AS field_name,
           c.value_numeric, c.value_numeric_text, c.unit, c.last_updated
    FROM cells c JOIN pex_proc_elem_exec_param p ON p.id = c.parent_identity
    JOIN names n ON n.parent_identity = c.parent_identity
), ok AS (
    SELECT * FROM cand
    WHERE field_name IS NOT NULL AND value_numeric IS NOT NULL
      AND field_name NOT IN ('sample_id', 'data_id', 'meter_number', 'meter number', 'sampling_point_time',
                             'sampling point time', 'sampling point time *')
      AND NOT contains(field_name, 'weight') AND NOT contains(field_name, 'mass')
      AND NOT contains(field_name, 'tare') AND NOT contains(field_name, 'gross')
), firsts AS (
    SELECT *, rank() OVER (PARTITION BY step_id, item_index, group_index ORDER BY source_position, field_name) AS rk FROM ok
), sel AS (
    SELECT DISTINCT step_id, item_index, group_index FROM firsts WHERE rk = 1
), mv AS (
    SELECT parent_identity, item_index, COALESCE(group_index, 1) AS group_index,
           CASE WHEN regexp_matches(value_string, '^\s*$') THEN NULL ELSE value_string END AS value_string,
           CASE WHEN regexp_matches(value_text, '^\s*$') THEN NULL ELSE value_text END AS value_text,
           CASE WHEN regexp_matches(value_numeric_text, '^\s*$') THEN NULL ELSE value_numeric_text END AS value_numeric_text,
           value_numeric
    FROM cor_parameter_value
    WHERE value_key = 'A' AND parent_identity IN (SELECT id FROM pex_proc_elem_exec_param)
), mcells AS (
    SELECT parent_identity, item_index, group_index, max(value_string) AS vs, max(value_text) AS vt,
           max(value_numeric_text) AS vnt, max(value_numeric) AS vn
    FROM mv GROUP BY parent_identity, item_index, group_index
), meta AS (
    SELECT p.parent_id AS step_id, c.item_index, c.group_index,
           max(CASE WHEN lower(trim(n.raw_name)) = 'sample_id' THEN coalesce(c.vs, c.vt, c.vnt,
                    CASE WHEN c.vn IS NULL THEN NULL
                         WHEN contains(CAST(c.vn AS VARCHAR), '.')
                         THEN regexp_replace(regexp_replace(CAST(c.vn AS VARCHAR), '0+$', ''), '\.$', '')
                         ELSE CAST(c.vn AS VARCHAR) END) END) AS packet_sample_id
    FROM mcells c JOIN pex_proc_elem_exec_param p ON p.id = c.parent_identity
    LEFT JOIN names n ON n.parent_identity = c.parent_identity
    GROUP BY p.parent_id, c.item_index, c.group_index
), steps AS (
    SELECT id AS step_id, upper(parent_id) AS execution_id,
           'urn:pexelement:' || lower(substr(id, 1, 8) || '-' || substr(id, 9, 4) || '-' || substr(id, 13, 4)
                 || '-' || substr(id, 17, 4) || '-' || substr(id, 21, 12)) AS context
    FROM pex_proc_elem_exec
), pk AS (
    SELECT s.step_id, s.item_index, s.group_index, m.packet_sample_id, st.execution_id, st.context
    FROM sel s
    LEFT JOIN meta m ON m.step_id = s.step_id AND m.item_index IS NOT DISTINCT FROM s.item_index AND m.group_index = s.group_index
    LEFT JOIN steps st ON st.step_id = s.step_id
), first_map AS (
    SELECT context, row_index, mapped_sample_id FROM (
        SELECT context, row_index, upper(mapped_sample_id) AS mapped_sample_id,
               row_number() OVER (PARTITION BY context, row_index ORDER BY id) AS rn
        FROM (SELECT DISTINCT id, context, row_index, mapped_sample_id FROM res_measurementsample
              WHERE context IS NOT NULL AND NOT regexp_matches(context, '^\s*$') AND row_index IS NOT NULL)
    ) WHERE rn = 1
), t1 AS (
    SELECT pk.*, sl.task_row_id AS slot_task, sm.sample_id AS s1
    FROM pk LEFT JOIN slots sl ON sl.execution_id = pk.execution_id AND sl.global_index = pk.item_index
    LEFT JOIN sam_sample sm ON sm.sample_id = sl.token
), t2 AS (
    SELECT t1.*, sm.sample_id AS s2
    FROM t1 LEFT JOIN first_map f ON t1.s1 IS NULL AND f.context = t1.context AND f.row_index = t1.item_index
    LEFT JOIN sam_sample sm ON sm.id = f.mapped_sample_id
), t2task AS (
    SELECT t2.*, sl.task_row_id AS t2_task
    FROM t2 LEFT JOIN slots sl ON t2.s1 IS NULL AND t2.s2 IS NOT NULL AND sl.execution_id = t2.execution_id AND sl.token = t2.s2
), t3 AS (
    SELECT t2task.*, sm.sample_id AS s3
    FROM t2task LEFT JOIN sam_sample sm ON t2task.s1 IS NULL AND t2task.s2 IS NULL AND sm.sample_id = t2task.packet_sample_id
), readings AS (
    SELECT DISTINCT coalesce(s1, s2, s3) AS sample_id FROM t3
), mrows AS (
    SELECT DISTINCT id, mapped_sample_id, sample_id AS typed, context FROM res_measurementsample
), owned AS (
    SELECT s.id, r.context FROM sam_sample s JOIN mrows r ON r.mapped_sample_id = s.id
    UNION ALL SELECT s.id, r.context FROM sam_sample s JOIN mrows r ON r.typed = s.sample_id
    UNION ALL SELECT s.id, r.context FROM sam_sample s JOIN mrows r ON r.typed = s.name
), passed AS (
    SELECT o.id, bool_or(st.step_id IS NOT NULL) AS in_step,
           coalesce(bool_or(st.step_id IN (SELECT step_id FROM sel)), false) AS in_packet
    FROM owned o LEFT JOIN steps st ON st.context = o.context GROUP BY o.id
), stages AS (
    SELECT s.id, s.sample_id, s.sample_id IN (SELECT sample_id FROM readings WHERE sample_id IS NOT NULL) AS has_reading,
           s.sample_id IN (SELECT token FROM slots) AS listed, p.id IS NOT NULL AS measured,
           coalesce(p.in_step, false) AS in_step, coalesce(p.in_packet, false) AS in_packet
    FROM sam_sample s LEFT JOIN passed p ON p.id = s.id
)
SELECT *, CASE WHEN has_reading THEN NULL WHEN NOT listed THEN 'listed' WHEN NOT measured THEN 'measured'
               WHEN NOT in_step THEN 'in_step' WHEN NOT in_packet THEN 'in_packet' ELSE 'position' END AS lost_at
FROM stages
