-- Rival item indexes of each measurement row within its context.
WITH r AS (
    SELECT DISTINCT id, context, measurement_id, row_index
    FROM res_measurementsample WHERE context IS NOT NULL AND NOT regexp_matches(context, '^\s*$')
)
SELECT r.id AS row_id, r.context, r.measurement_id, r.row_index,
       CAST(row_number() OVER (PARTITION BY r.context ORDER BY r.row_index NULLS LAST, r.id) - 1 AS INTEGER) AS ordinal,
       CAST(r.row_index - min(r.row_index) OVER (PARTITION BY r.context) AS INTEGER) AS from_min,
       CASE WHEN r.row_index IS NULL THEN 0 ELSE
         (SELECT count(*) FROM r r2 WHERE r2.context = r.context AND r2.row_index < r.row_index) END AS by_rank,
       CASE WHEN r.row_index IS NULL THEN 0 ELSE
         (SELECT count(DISTINCT r2.row_index) FROM r r2 WHERE r2.context = r.context AND r2.row_index < r.row_index) END AS by_dense_rank,
       count(*) OVER (PARTITION BY r.context) AS context_rows,
       count(*) OVER (PARTITION BY r.context, r.measurement_id) AS measurement_rows
FROM r
