-- The measurements of every sample.
SELECT DISTINCT s.sample_id, ms.id AS row_id, m.id AS measurement_id, m.record_name, m.measurement_type, ms.row_index,
       CASE WHEN regexp_matches(ms.sample_id, '^\s*$') THEN NULL ELSE ms.sample_id END AS instrument_sample_id, m.record_date
FROM res_measurementsample ms
JOIN sam_sample s ON s.id = upper(ms.mapped_sample_id)
JOIN res_measurement m ON m.id = upper(ms.measurement_id)
