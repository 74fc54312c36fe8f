-- Per measurement context and row index, the mapped sample of the row with
-- the lowest row id.
WITH r AS (
    SELECT DISTINCT id, context, row_index, upper(mapped_sample_id) AS mapped_sample_id
    FROM res_measurementsample WHERE context IS NOT NULL AND NOT regexp_matches(context, '^\s*$') AND row_index IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY context, row_index ORDER BY id) AS rn FROM r
)
SELECT context, row_index, id AS row_id, mapped_sample_id FROM ranked WHERE rn = 1
