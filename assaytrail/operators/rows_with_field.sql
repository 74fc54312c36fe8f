-- Every cell of the packet rows whose meter_number field holds the text 2.
WITH v AS (
    SELECT parent_identity, item_index, COALESCE(group_index, 1) AS group_index,
           CASE WHEN regexp_matches(value_string, '^\s*$') THEN NULL ELSE value_string END AS value_string,
           CASE WHEN regexp_matches(value_text, '^\s*$') THEN NULL ELSE value_text END AS value_text,
           CASE WHEN regexp_matches(value_numeric_text, '^\s*$') THEN NULL ELSE value_numeric_text END AS value_numeric_text,
           value_numeric
    FROM cor_parameter_value
    WHERE value_key = 'A' AND parent_identity IN (SELECT id FROM pex_proc_elem_exec_param)
), cells AS (
    SELECT parent_identity, item_index, group_index, max(value_string) AS vs, max(value_text) AS vt,
           max(value_numeric_text) AS vnt, max(value_numeric) AS vn
    FROM v GROUP BY parent_identity, item_index, group_index
), names AS (
    SELECT parent_identity,
           max(CASE WHEN value_type = 'Equipment' AND NOT regexp_matches(value_string, '^\s*$') THEN value_string END) AS raw_name
    FROM cor_parameter_value WHERE value_key = 'AE' GROUP BY parent_identity
), named AS (
    SELECT p.parent_id AS step_id, c.item_index, c.group_index, c.parent_identity AS param_id, lower(trim(n.raw_name)) AS field_name,
           coalesce(c.vs, c.vt, c.vnt,
                    CASE WHEN c.vn IS NULL THEN NULL
                         WHEN contains(CAST(c.vn AS VARCHAR), '.')
                         THEN regexp_replace(regexp_replace(CAST(c.vn AS VARCHAR), '0+$', ''), '\.$', '')
                         ELSE CAST(c.vn AS VARCHAR) END) AS cell_text
    FROM cells c JOIN pex_proc_elem_exec_param p ON p.id = c.parent_identity
    LEFT JOIN names n ON n.parent_identity = c.parent_identity
), hits AS (
    SELECT DISTINCT step_id, item_index, group_index FROM named WHERE field_name = 'meter_number' AND cell_text = '2'
)
SELECT n.step_id, n.item_index, n.group_index, n.param_id, n.field_name, n.cell_text
FROM named n JOIN hits h ON h.step_id = n.step_id AND h.item_index IS NOT DISTINCT FROM n.item_index AND h.group_index = n.group_index
