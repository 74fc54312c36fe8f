-- Every instrument field with its own name, the one its packet defines at its
-- position, and that of another field at the same position.
WITH own AS (
    SELECT parent_identity,
           max(CASE WHEN value_type = 'Equipment' AND NOT regexp_matches(value_string, '^\s*$') THEN value_string END) AS raw_name
    FROM cor_parameter_value WHERE value_key = 'AE' GROUP BY parent_identity
), steps AS (
    SELECT id AS step_id,
           'urn:pexelement:' || lower(substr(id, 1, 8) || '-' || substr(id, 9, 4) || '-' || substr(id, 13, 4)
                 || '-' || substr(id, 17, 4) || '-' || substr(id, 21, 12)) AS urn
    FROM pex_proc_elem_exec
), packets AS (
    SELECT s.step_id, arg_min(m.packet_fields, m.id) AS packet_fields
    FROM res_measurementsample r JOIN steps s ON s.urn = r.context JOIN res_measurement m ON m.id = r.measurement_id
    GROUP BY s.step_id
), named AS (
    SELECT p.id AS param_id, p.parent_id AS step_id, p.source_position, nullif(lower(trim(o.raw_name)), '') AS own_name,
           nullif(lower(trim(k.packet_fields[p.source_position + 1])), '') AS defined_name
    FROM pex_proc_elem_exec_param p LEFT JOIN own o ON o.parent_identity = p.id LEFT JOIN packets k ON k.step_id = p.parent_id
    WHERE p.type = 'Equipment'
), all_names AS (
    SELECT n.*, (SELECT max(s.own_name) FROM named s
                 WHERE s.step_id = n.step_id AND s.source_position = n.source_position AND s.param_id <> n.param_id) AS sibling_name
    FROM named n
)
SELECT *, COALESCE(own_name, defined_name, sibling_name) AS field_name,
       CASE WHEN own_name IS NOT NULL THEN 'own' WHEN defined_name IS NOT NULL THEN 'definition'
            WHEN sibling_name IS NOT NULL THEN 'sibling' ELSE 'none' END AS name_source,
       COALESCE(replace(own_name, ' ', '_') <> replace(defined_name, ' ', '_'), false) AS conflict
FROM all_names
