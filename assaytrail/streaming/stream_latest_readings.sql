-- Current value of each instrument cell: the newest numeric reading per step
-- parameter, position and group (ties to the greatest value id).
WITH v AS (
    SELECT DISTINCT v.id, upper(v.parent_identity) AS parent_identity, v.item_index, COALESCE(v.group_index, 1) AS group_index,
           v.value_numeric, v.last_updated
    FROM cor_parameter_value v JOIN pex_proc_elem_exec_param p ON p.id = upper(v.parent_identity)
    WHERE v.value_key = 'A' AND v.item_index IS NOT NULL AND v.value_numeric IS NOT NULL AND p.type = 'Equipment'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY parent_identity, item_index, group_index ORDER BY last_updated DESC NULLS LAST, id DESC) AS rn
    FROM v
)
SELECT parent_identity, item_index, group_index, id AS value_id, value_numeric, last_updated FROM ranked WHERE rn = 1
