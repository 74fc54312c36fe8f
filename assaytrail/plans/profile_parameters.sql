-- Per manual characteristic: value count, numeric count, least and greatest number.
WITH v AS (
    SELECT DISTINCT v.id, p.display_name, v.value_numeric
    FROM cor_parameter_value v JOIN cor_parameter p ON p.id = upper(v.parent_identity)
    WHERE v.value_key = 'A'
)
SELECT CASE WHEN regexp_matches(display_name, '^\s*$') THEN NULL ELSE display_name END AS characteristic,
       count(*) AS value_rows, count(value_numeric) AS numeric_rows,
       min(value_numeric) AS min_numeric, max(value_numeric) AS max_numeric
FROM v GROUP BY 1
