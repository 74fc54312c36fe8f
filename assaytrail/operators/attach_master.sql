-- Each sample with its master sample's business ID.
SELECT s.id, s.sample_id, s.master_sample_id AS master_row_id, m.sample_id AS master_sample_id
FROM sam_sample s LEFT JOIN sam_sample m ON m.id = s.master_sample_id
