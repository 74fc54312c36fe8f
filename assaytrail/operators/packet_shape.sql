-- Size of each instrument packet: greatest item index and distinct items.
SELECT p.parent_id AS step_id, max(v.item_index) AS max_item_index, count(DISTINCT v.item_index) AS distinct_items,
       count(DISTINCT v.item_index) > 1 AS multi_row
FROM cor_parameter_value v JOIN pex_proc_elem_exec_param p ON p.id = v.parent_identity
WHERE v.value_key = 'A' AND v.item_index IS NOT NULL AND p.type = 'Equipment'
GROUP BY p.parent_id
