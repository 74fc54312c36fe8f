-- Per execution, the greatest process-number-and-states text among its steps
-- that flag any done or abandoned item.
SELECT upper(parent_id) AS execution_id, max(CAST(process_number AS VARCHAR) || ':' || item_states) AS summary
FROM pex_proc_elem_exec
WHERE contains(item_states, 'X') OR contains(item_states, 'D')
GROUP BY upper(parent_id)
