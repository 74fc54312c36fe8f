-- Task parameters whose name or display name contains "moisture" (any case),
-- with their live values and the sample at each value's position.
WITH params AS (
    SELECT id, task_id, name, display_name FROM cor_parameter
    WHERE contains(lower(name), 'moisture') OR contains(lower(display_name), 'moisture')
), vals AS (
    SELECT DISTINCT v.id AS value_id, p.task_id AS task_row_id, p.name, p.display_name, v.item_index,
           CASE WHEN regexp_matches(v.value_string, '^\s*$') THEN NULL ELSE v.value_string END AS value_string, v.last_updated
    FROM cor_parameter_value v JOIN params p ON p.id = upper(v.parent_identity)
    WHERE v.value_key = 'A' AND (v.deleted IS NULL OR v.deleted <> 'Y')
), toks AS (
    SELECT id, regexp_extract_all(sample_list, '[^,]+') AS t
    FROM req_task WHERE sample_list IS NOT NULL AND NOT regexp_matches(sample_list, '^\s*$')
), slots AS (
    SELECT id AS task_row_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS item_index, unnest(t) AS token FROM toks
)
SELECT sm.sample_id, tk.task_id, v.name, v.display_name, v.value_id, v.item_index, v.value_string, v.last_updated
FROM vals v
LEFT JOIN slots s ON s.task_row_id = v.task_row_id AND s.item_index = v.item_index
LEFT JOIN sam_sample sm ON sm.sample_id = s.token
LEFT JOIN req_task tk ON tk.id = v.task_row_id
