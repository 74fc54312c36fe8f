-- Samples of the reported workspace whose master, if found, is
-- not the planned placeholder.
WITH ws AS (
    SELECT '73840F1B83DA70EA34D29339C8C018E6' AS workspace_id
)
SELECT s.id, s.sample_id, m.sample_id AS master_sample_id
FROM sam_sample s LEFT JOIN sam_sample m ON m.id = s.master_sample_id
WHERE s.workspace_id = (SELECT workspace_id FROM ws)
  AND (m.sample_id IS NULL OR m.sample_id <> 'planned')
