-- Value rows updated at or after the mark (2026-01-01 00:00) minus ten
-- minutes, with no upper bound; repeats once.
SELECT DISTINCT id AS value_id, upper(parent_identity) AS parent_identity, item_index, value_key, last_updated
FROM cor_parameter_value
WHERE last_updated >= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 10 MINUTE
