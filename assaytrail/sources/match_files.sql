-- Measurement-to-file pairs by full record name or by the part after the
-- last slash; a pair found both ways counts as full.
WITH pairs AS (
    SELECT m.id AS measurement_id, f.id AS file_id, m.record_name, f.name AS file_name,
           CASE WHEN f.name = m.record_name THEN 'full' ELSE 'basename' END AS match
    FROM res_measurement m JOIN file_content f
      ON f.name = m.record_name
      OR (contains(m.record_name, '/') AND f.name = regexp_extract(m.record_name, '[^/]*$'))
    WHERE m.record_name IS NOT NULL AND NOT regexp_matches(m.record_name, '^\s*$')
)
SELECT DISTINCT * FROM pairs
