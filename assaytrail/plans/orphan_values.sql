-- Value rows that cannot be used: no known parent, or a value without a position.
WITH v AS (SELECT DISTINCT id, upper(parent_identity) AS parent_identity, value_key, item_index FROM cor_parameter_value)
SELECT id AS value_id, parent_identity, value_key,
       CASE WHEN parent_identity NOT IN (SELECT id FROM cor_parameter) AND parent_identity NOT IN (SELECT id FROM pex_proc_elem_exec_param)
            THEN 'no_parent' ELSE 'no_position' END AS reason
FROM v
WHERE (parent_identity NOT IN (SELECT id FROM cor_parameter) AND parent_identity NOT IN (SELECT id FROM pex_proc_elem_exec_param))
   OR (value_key = 'A' AND item_index IS NULL)
