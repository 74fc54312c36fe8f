-- Earlier attribution cascade for instrument packet rows: typed sample ID,
-- then the measurement row at the same ordinal in the step's context
-- (multi-row packets), then any sample mapped in the context (single-row
-- packets), then the sample at the same local position of each linked task.
WITH v AS (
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
), shape AS (
    SELECT p.parent_id AS step_id, max(v.item_index) AS max_item_index
    FROM cor_parameter_value v JOIN pex_proc_elem_exec_param p ON p.id = v.parent_identity
    WHERE v.value_key = 'A' AND v.item_index IS NOT NULL AND p.type = 'Equipment'
    GROUP BY p.parent_id
), pk AS (
    SELECT DISTINCT s.step_id, s.item_index, s.group_index, m.packet_sample_id, st.execution_id, st.context,
           COALESCE(sh.max_item_index, 0) > 0 AS multi
    FROM sel s
    LEFT JOIN meta m ON m.step_id = s.step_id AND m.item_index = s.item_index AND m.group_index = s.group_index
    LEFT JOIN steps st ON st.step_id = s.step_id
    LEFT JOIN shape sh ON sh.step_id = s.step_id
    WHERE s.item_index IS NOT NULL
), mrows AS (
    SELECT DISTINCT id, context, row_index, upper(mapped_sample_id) AS mapped_sample_id
    FROM res_measurementsample WHERE context IS NOT NULL AND NOT regexp_matches(context, '^\s*$')
), ords AS (
    SELECT context, CAST(row_number() OVER (PARTITION BY context ORDER BY row_index NULLS LAST, id) - 1 AS INTEGER) AS ordinal,
           mapped_sample_id
    FROM mrows
), cands AS (
    SELECT DISTINCT * FROM (
        SELECT pk.step_id, pk.item_index, pk.group_index, s.id AS sample_row_id, s.sample_id, 1 AS tier
        FROM pk JOIN sam_sample s ON s.sample_id = pk.packet_sample_id
        UNION ALL
        SELECT pk.step_id, pk.item_index, pk.group_index, s.id, s.sample_id, 2
        FROM pk JOIN ords o ON o.context = pk.context AND o.ordinal = pk.item_index
        JOIN sam_sample s ON s.id = o.mapped_sample_id
        WHERE pk.multi
        UNION ALL
        SELECT pk.step_id, pk.item_index, pk.group_index, s.id, s.sample_id, 3
        FROM pk JOIN (SELECT DISTINCT context, mapped_sample_id FROM ords) o ON o.context = pk.context
        JOIN sam_sample s ON s.id = o.mapped_sample_id
        WHERE NOT pk.multi
    )
), best AS (
    SELECT step_id, item_index, group_index, min(tier) AS tier FROM cands GROUP BY step_id, item_index, group_index
), chosen AS (
    SELECT c.step_id, c.item_index, c.group_index, c.sample_row_id, c.sample_id, CAST(NULL AS VARCHAR) AS task_row_id, c.tier
    FROM cands c JOIN best b ON b.step_id = c.step_id AND b.item_index = c.item_index AND b.group_index = c.group_index AND b.tier = c.tier
), rest AS (
    SELECT * FROM pk WHERE NOT EXISTS (
        SELECT 1 FROM best b WHERE b.step_id = pk.step_id AND b.item_index = pk.item_index AND b.group_index = pk.group_index)
), executions AS (
    SELECT DISTINCT upper(parent_id) AS execution_id FROM pex_proc_elem_exec WHERE parent_id IS NOT NULL
), dashed AS (
    SELECT execution_id,
           lower(substr(execution_id, 1, 8) || '-' || substr(execution_id, 9, 4) || '-' || substr(execution_id, 13, 4)
                 || '-' || substr(execution_id, 17, 4) || '-' || substr(execution_id, 21, 12)) AS uuid
    FROM executions
), linked AS (
    SELECT d.execution_id, t.id AS task_row_id, regexp_extract_all(t.sample_list, '[^,]+') AS toks
    FROM req_task t JOIN dashed d ON contains(t.work_item, d.uuid)
    WHERE t.life_cycle_state IN ('released', 'completed') AND t.sample_list IS NOT NULL AND NOT regexp_matches(t.sample_list, '^\s*$')
), lists AS (
    SELECT execution_id, task_row_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS item_index, unnest(toks) AS token FROM linked
), t4 AS (
    SELECT DISTINCT r.step_id, r.item_index, r.group_index, s.id AS sample_row_id, s.sample_id, l.task_row_id, 4 AS tier
    FROM rest r JOIN lists l ON l.execution_id = r.execution_id AND l.item_index = r.item_index
    JOIN sam_sample s ON s.sample_id = l.token
), unmatched AS (
    SELECT r.step_id, r.item_index, r.group_index, CAST(NULL AS VARCHAR) AS sample_row_id, CAST(NULL AS VARCHAR) AS sample_id,
           CAST(NULL AS VARCHAR) AS task_row_id, 0 AS tier
    FROM rest r WHERE NOT EXISTS (
        SELECT 1 FROM t4 WHERE t4.step_id = r.step_id AND t4.item_index = r.item_index AND t4.group_index = r.group_index)
), found AS (
    SELECT * FROM chosen UNION ALL SELECT * FROM t4 UNION ALL SELECT * FROM unmatched
)
SELECT f.step_id, f.item_index, f.group_index, st.execution_id, f.sample_row_id, f.sample_id, f.task_row_id, CAST(f.tier AS INTEGER) AS tier
FROM found f LEFT JOIN steps st ON st.step_id = f.step_id
