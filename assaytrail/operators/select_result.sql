-- One numeric result per packet row: the candidate field first in packet
-- order, metadata and weighing fields excluded; exact ties are maximised.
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
)
SELECT step_id, item_index, group_index, max(field_name) AS field_name, max(value_numeric) AS value_numeric,
       max(value_numeric_text) AS value_numeric_text, max(unit) AS unit, max(last_updated) AS last_updated
FROM firsts WHERE rk = 1 GROUP BY step_id, item_index, group_index
