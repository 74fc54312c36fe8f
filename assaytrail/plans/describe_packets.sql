-- Each measurement's instrument, packet fields and whether the packet defines
-- the meter reading, with its number of measurement rows.
WITH rows AS (
    SELECT upper(measurement_id) AS measurement_id, count(DISTINCT id) AS n FROM res_measurementsample GROUP BY 1
)
SELECT m.id AS measurement_id, m.equipment_id, m.measurement_type, array_to_string(m.packet_fields, ',') AS fields,
       CAST(len(m.packet_fields) AS INTEGER) AS field_count,
       len(list_filter(m.packet_fields, lambda x: upper(replace(x, ' ', '_')) = 'OV_METER_READING')) > 0 AS has_meter_reading,
       coalesce(r.n, 0) AS rows
FROM res_measurement m LEFT JOIN rows r ON r.measurement_id = m.id
