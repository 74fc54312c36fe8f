-- Samples whose business ID is in the cohort list, once per cohort.
WITH keys AS (
    SELECT DISTINCT * FROM (VALUES ('S0000000001', 'good'), ('S0000000002', 'good'), ('S0000000003', 'failing'),
                                   ('S0000000004', 'failing')) AS k(sample_id, cohort)
)
SELECT s.id, s.sample_id, k.cohort FROM sam_sample s JOIN keys k ON k.sample_id = s.sample_id
